"""Fatigue episodes: each doctor's admissions replayed through the fatigue rule.

An admission during a doctor's rest is blocked and counts nowhere; a kept
Critical admission that brings the doctor's kept Critical admissions of the last
12 hours (itself included) to 5 or more starts an 8-hour rest.  Blocking feeds
back into the count, so the replay is an ordered fold per doctor.

Only stretches that can hold an episode are replayed: a doctor's Critical admissions are
grouped into sessions with no long gap inside, and those with fewer than 5 are left out.  A
session's rests are over before the next one begins, so sessions are independent, and a busy
doctor's are spread over many tasks.  `mapInPandas` walks the sorted rows of each session
carrying only the kept Critical times of the last 12 hours and the open episode.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import is_value
from wardflow.operators.reactions import critical_admissions, micros
from wardflow.sources.tables import Tables

EPISODE_SCHEMA = "doctor_id long, start_us long, until_us long, blocked long"
HOUR_US = 3_600_000_000


class FatigueRule:
    """Parameters of the rule: `limit` Critical admissions within `window_hours`
    start a rest of `rest_hours`."""

    def __init__(self, limit: int = 5, window_hours: int = 12, rest_hours: int = 8):
        self.limit = limit
        self.window_us = window_hours * HOUR_US
        self.rest_us = rest_hours * HOUR_US


class DoctorFatigue:
    """One doctor's replay state: kept Critical times in the window and the open episode."""

    __slots__ = ("rule", "recent", "start", "until", "blocked")

    def __init__(self, rule: FatigueRule):
        self.rule = rule
        self.recent = deque()
        self.start = None
        self.until = None
        self.blocked = 0

    def step(self, t: int, critical: bool):
        """Apply one admission at time t; returns a closed episode or None, and
        whether an episode started at t."""
        closed = None
        if self.start is not None:
            if t < self.until:
                self.blocked += 1
                return None, False
            closed = (self.start, self.until, self.blocked)
            self.start = self.until = None
            self.blocked = 0
        started = False
        if critical:
            self.recent.append(t)
            low = t - self.rule.window_us
            while self.recent and self.recent[0] < low:
                self.recent.popleft()
            if len(self.recent) >= self.rule.limit:
                self.start, self.until, self.blocked = t, t + self.rule.rest_us, 0
                started = True
        return closed, started

    def close(self):
        if self.start is None:
            return None
        return (self.start, self.until, self.blocked)


def _episode_batches(rule: FatigueRule):
    def run(batches):
        doctor, session, state = None, None, None
        out = []
        for pdf in batches:
            docs = pdf["doctor_id"].to_numpy()
            sessions = pdf["session"].to_numpy()
            times = pdf["t_us"].to_numpy().astype(np.int64)
            crit = pdf["critical"].to_numpy().astype(bool)
            for i in range(len(pdf)):
                d = docs[i]
                if d != doctor or sessions[i] != session:
                    if state is not None and (ep := state.close()) is not None:
                        out.append((doctor, *ep))
                    doctor, session, state = d, sessions[i], DoctorFatigue(rule)
                closed, _ = state.step(int(times[i]), bool(crit[i]))
                if closed is not None:
                    out.append((doctor, *closed))
            if out:
                yield pd.DataFrame(out, columns=["doctor_id", "start_us", "until_us", "blocked"])
                out = []
        if state is not None and (ep := state.close()) is not None:
            yield pd.DataFrame([(doctor, *ep)], columns=["doctor_id", "start_us", "until_us", "blocked"])

    return run


def admissions_for_replay(t: Tables, rule: FatigueRule, admission: DataFrame | None = None) -> DataFrame:
    """doctor_id, session, admission_id, t_us (admission time in microseconds), critical: the
    admissions of every session that can hold an episode.

    A session is named by its first microsecond and lasts longer than a rest after its last
    Critical admission.  Admissions find their session by doctor and day.
    """
    admission = t.admission if admission is None else admission
    gap_us = max(rule.window_us, rule.rest_us) + HOUR_US
    sessions = critical_admissions(t, admission).groupBy(
        "doctor_id", F.session_window("admission_date", f"{gap_us} microseconds").alias("w")
    ).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= rule.limit)
    days = sessions.select(
        "doctor_id", micros("w.start").alias("session"), micros("w.end").alias("end_us"),
        F.explode(F.sequence(F.to_date("w.start"), F.to_date("w.end"))).alias("day"))
    rows = admission.select(
        "admission_id", "doctor_id", "patient_id", micros("admission_date").alias("t_us"),
        F.to_date("admission_date").alias("day"),
    ).join(days, ["doctor_id", "day"]).filter((F.col("t_us") >= F.col("session")) & (F.col("t_us") < F.col("end_us")))
    critical = t.patient.filter(is_value("emergency_level", "Critical")).select("patient_id").distinct()
    return rows.join(critical.withColumn("critical", F.lit(True)), "patient_id", "left").select(
        "doctor_id", "session", "admission_id", "t_us", F.coalesce("critical", F.lit(False)).alias("critical"))


def from_micros(c) -> F.Column:
    return F.timestamp_add("MICROSECOND", F.col(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def fatigue_episodes(t: Tables, rule: FatigueRule | None = None, admission: DataFrame | None = None) -> DataFrame:
    """One row per episode: doctor_id, start, until, blocked."""
    rule = rule or FatigueRule()
    rows = admissions_for_replay(t, rule, admission)
    parts = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(parts, "doctor_id", "session").sortWithinPartitions(
        "doctor_id", "session", "t_us", "admission_id")
    eps = ordered.mapInPandas(_episode_batches(rule), EPISODE_SCHEMA)
    return eps.select(
        "doctor_id", from_micros("start_us").alias("start"), from_micros("until_us").alias("until"), "blocked"
    )


def fatigue_summary(t: Tables, rule: FatigueRule | None = None) -> DataFrame:
    """Per doctor row: episodes, blocked admissions and total rest hours."""
    eps = fatigue_episodes(t, rule).groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("blocked").alias("blocked"),
        F.sum(F.timestamp_diff("HOUR", F.col("start"), F.col("until"))).alias("rest_hours"),
    )
    return t.doctor.select("doctor_id").join(eps, "doctor_id", "left").select(
        "doctor_id",
        F.coalesce("episodes", F.lit(0)).cast("long").alias("episodes"),
        F.coalesce("blocked", F.lit(0)).cast("long").alias("blocked"),
        F.coalesce("rest_hours", F.lit(0)).cast("long").alias("rest_hours"),
    )
