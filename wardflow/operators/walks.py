"""What each request finds at its doctor and bed, by applying the requests of each in order.

Outcomes at one doctor or bed turn each other: a rest refuses the admissions that would have
started the next one, and a bed is free for an admission only if the stay before it was
accepted and has ended.  So the requests of a doctor or bed are walked once, sorted, with its
state carried from row to row.  Doctors and beds are spread over the tasks, which read narrow
rows batch by batch.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import is_value
from wardflow.operators.admissions import FATIGUE_LIMIT, NEVER, REST_HOURS, WINDOW_HOURS
from wardflow.operators.fatigue import HOUR_US
from wardflow.operators.reactions import micros

#: The `ends` of a rest that ends by the clock, and the seq of what the stored tables say.
BY_CLOCK = STORED = -(2**63)
FOUND = "seq long, resting boolean, tired boolean, frees boolean"
#: `kind` is null for what is given, not to be decided; `stays` is then the change of the doctor's stays.
ROW = ["doctor_id", "seq", "kind", "ok", "critical", "near", "stays", "sets", "fatigued", "ts", "clock", "until", "ends"]


class Doctor:
    """One doctor's state between two requests."""

    __slots__ = ("stays", "fatigued", "until", "ends", "critical")

    def __init__(self):
        self.stays, self.fatigued, self.until, self.ends = 0, False, NEVER, BY_CLOCK
        self.critical: list[int] = []

    def take(self, critical, stays, sets, fatigued, ts, until, ends) -> None:
        """Take over an effect that is given."""
        self.stays += stays
        if sets:
            self.fatigued, self.until, self.ends = fatigued, until, ends
        if critical:
            insort(self.critical, ts)

    def decide(self, seq, kind, ok, critical, near, stays, fatigued, ts, clock, ends) -> tuple[bool, bool, bool]:
        """Apply a request that passes all other checks if `ok`: whether the doctor rests, gets tired, is freed by it."""
        over = clock >= self.until if self.ends == BY_CLOCK else self.ends <= seq
        resting, tired, frees = self.fatigued and not over, False, False
        if kind == "discharge":
            frees = self.stays == stays
            if ok:
                self.stays -= stays
                if frees:
                    self.fatigued = False
            return resting, tired, frees
        if kind == "admit":
            if critical:
                first = bisect_left(self.critical, ts - WINDOW_HOURS * HOUR_US)
                tired = near + bisect_right(self.critical, ts) - first + 1 >= FATIGUE_LIMIT
            accepted = ok and not resting
        else:
            tired = fatigued
            accepted = ok and (tired or not resting)
        if accepted:
            self.fatigued, self.until, self.ends = tired, ts + REST_HOURS * HOUR_US, ends
            if kind == "admit":
                self.stays += 1
                if critical:
                    insort(self.critical, ts)
        return resting, tired, frees


def _walk_doctors(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, doctor = None, Doctor()
    for rows in batches:
        found = []
        for who, seq, kind, ok, critical, near, stays, sets, fatigued, ts, clock, until, ends in zip(
                *(rows[name].tolist() for name in ROW)):
            if who != current:
                current, doctor = who, Doctor()
            if kind is None:
                doctor.take(critical, stays, sets, fatigued, ts, until, ends)
            else:
                found.append((seq, *doctor.decide(seq, kind, ok, critical, near, stays, fatigued, ts, clock, ends)))
        yield pd.DataFrame(found, columns=["seq", "resting", "tired", "frees"])


def walk_doctors(requests: DataFrame, events: DataFrame, stored: DataFrame, late_critical: DataFrame) -> DataFrame:
    """seq, resting, tired, frees of the `requests` that name a doctor.

    `events` are the effects of other requests, `stored` has the doctors of the stored tables,
    and `late_critical` the stored Critical admissions that count from a request on.
    """
    no, zero = F.lit(False), F.lit(0)
    asked = requests.filter(F.col("doctor_id").isNotNull() & F.col("kind").isin("admit", "discharge", "doctor_status")).select(
        "doctor_id", "seq", "kind", "ok", F.coalesce("critical", no).alias("critical"), F.coalesce("s_crit", zero).alias("near"),
        F.when(F.col("kind") == "discharge", -F.col("stays")).otherwise(0).alias("stays"),
        no.alias("sets"), is_value("availability_status", "Fatigued").alias("fatigued"), micros("ts").alias("ts"),
        micros("clock").alias("clock"), F.lit(NEVER).alias("until"), F.coalesce("rest_ends", F.lit(BY_CLOCK)).alias("ends"))

    def given(rows: DataFrame, seq, critical, stays, state: str | None, ts) -> DataFrame:
        sets = no if state is None else F.col(state).isNotNull()
        fatigued = no if state is None else is_value(f"{state}.status", "Fatigued")
        until = F.lit(None).cast("long") if state is None else micros(f"{state}.until")
        ends = F.lit(None).cast("long") if state is None else F.col(f"{state}.expiry_seq")
        return rows.select(
            "doctor_id", seq.alias("seq"), F.lit(None).cast("string").alias("kind"), no.alias("ok"), critical.alias("critical"),
            zero.alias("near"), F.coalesce(stays, zero).cast("int").alias("stays"), sets.alias("sets"), fatigued.alias("fatigued"),
            ts.alias("ts"), F.lit(0).cast("long").alias("clock"), F.coalesce(until, F.lit(NEVER)).alias("until"),
            F.coalesce(ends, F.lit(BY_CLOCK)).alias("ends"))

    others = events.join(requests.select("seq"), "seq", "left_anti")
    known = given(stored, F.lit(STORED), no, F.col("doctor_stays"), "stored_doctor", F.lit(0).cast("long")).unionByName(
        given(others, F.col("seq"), F.coalesce((F.col("kind") == "admit") & F.col("critical"), no), F.col("stays"), "doctor",
              micros("ts"))).unionByName(
        given(late_critical, F.col("seq"), F.lit(True), zero, None, micros("ts")))
    rows = asked.unionByName(known.join(asked.select("doctor_id").distinct(), "doctor_id", "left_semi"))
    return rows.select(*ROW).repartition("doctor_id").sortWithinPartitions("doctor_id", "seq").mapInPandas(_walk_doctors, FOUND)


BED_FOUND = "seq long, free boolean, stay int, taken boolean"
BED_ROW = ["bed_id", "seq", "kind", "given", "ok", "frees", "sets", "own", "admission_id"]
#: What has become of an admission that the feed asks for.
ABSENT, ACTIVE, ENDED = 0, 1, 2


def _walk_beds(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, free, stays = None, False, {}
    for rows in batches:
        found = []
        for bed, seq, kind, given, ok, frees, sets, own, admission in zip(*(rows[name].tolist() for name in BED_ROW)):
            if bed != current:
                current, free, stays = bed, False, {}
            was_free, stay = free, stays.get(admission, ABSENT)
            if not given and kind == "admit":
                ok = ok and free
            elif not given and own:
                ok = ok and stay == ACTIVE
            if ok:
                free = frees if sets else free
                if kind in ("admit", "discharge"):
                    stays[admission] = ACTIVE if kind == "admit" else ENDED
            if not given:
                found.append((seq, was_free, stay, ok))
        yield pd.DataFrame(found, columns=["seq", "free", "stay", "taken"])


def walk_beds(requests: DataFrame, events: DataFrame, stored: DataFrame) -> DataFrame:
    """seq, free, stay, taken of the `requests` that name a bed: whether the bed is free for it, what has become of
    its admission if that was made by a request for this bed, and whether the request is taken to be accepted.

    `ok` says whether a request passes all checks that don't depend on these.
    """
    kind, yes, no = F.col("kind"), F.lit(True), F.lit(False)
    asked = requests.filter("bed_id IS NOT NULL AND kind != 'doctor_status'").select(
        "bed_id", "seq", "kind", no.alias("given"), "ok", F.col("frees_bed").alias("frees"), yes.alias("sets"),
        "own", F.coalesce("admission_id", F.lit(STORED)).alias("admission_id"))

    def given(rows: DataFrame, seq, kind, bed: str, admission) -> DataFrame:
        return rows.select("bed_id", seq.alias("seq"), kind.alias("kind"), yes.alias("given"), yes.alias("ok"),
                           is_value(f"{bed}.status", "Available").alias("frees"), F.col(bed).isNotNull().alias("sets"),
                           no.alias("own"), F.coalesce(admission, F.lit(STORED)).alias("admission_id"))

    others = events.join(requests.select("seq"), "seq", "left_anti")
    known = given(stored, F.lit(STORED), F.lit("stored"), "stored_bed", F.lit(STORED)).unionByName(
        given(others, F.col("seq"), kind, "bed", F.col("admission_id")))
    rows = asked.unionByName(known.join(asked.select("bed_id").distinct(), "bed_id", "left_semi"))
    return rows.select(*BED_ROW).repartition("bed_id").sortWithinPartitions("bed_id", "seq").mapInPandas(_walk_beds, BED_FOUND)
