"""The live census: admissions, beds and doctors kept current from the stream of
admit and discharge requests.

Each micro-batch of the request log is classified, and its admit and discharge requests
are replayed together in seq order (see `operators.roll_forward`) against the state committed
by the previous batch.  The rows of admissions, beds and doctors that this changes and the
batch's request outcomes are written as one snapshot version named after the batch id; a
batch whose version is already committed is skipped, so a restart from the checkpoint
neither loses nor repeats a change.  Now and then a batch writes the tables whole.

Repeated deliveries are dropped by the stream itself, whose state holds the seqs seen so far.
So a batch costs as much as it brings, however many came before it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import admissions as adm
from wardflow.operators import roll_forward as forward
from wardflow.session import cut_packed as cut
from wardflow.sources import requests as rq
from wardflow.sources import snapshot as snap
from wardflow.sources.schemas import API_REQUEST
from wardflow.sources.tables import Tables
from wardflow.streaming import batches

STATE_TABLES = ("admission", "bed", "doctor")


def current_state(spark: SparkSession, initial: Tables, state_root: str) -> Tables:
    """The stored tables with admission, bed and doctor as the latest committed batch left them."""
    latest = snap.read_snapshot(spark, state_root, base=initial)
    return initial.replace(**{name: latest[name] for name in STATE_TABLES})


def _changed_rows(t: Tables, events: DataFrame, clocks: DataFrame) -> dict[str, DataFrame]:
    """The rows of the state tables that the accepted requests and ended rests make or change."""
    touched = {name: t[name].join(events.select(f"{name}_id").distinct(), f"{name}_id", "left_semi")
               for name in ("admission", "bed")}
    tables = forward.census_tables(t.replace(**touched), events, clocks)
    before = t.doctor.select("doctor_id", F.struct("availability_status", "fatigued_until").alias("before"))
    doctor = tables["doctor"].join(before, "doctor_id")
    same = F.struct("availability_status", "fatigued_until").eqNullSafe(F.col("before"))
    return tables | {"doctor": doctor.filter(~same).drop("before")}


def apply_request_batch(batch: DataFrame, batch_id: int, version: str, initial: Tables, state_root: str) -> None:
    """Replay one micro-batch of request-log rows, each new to the stream, onto the committed state."""
    spark = batch.sparkSession
    t = current_state(spark, initial, state_root)
    classified = cut(rq.classify(batch, ("admit", "discharge")).filter("kind != 'unknown'"))
    clocks = cut(adm._clocks(classified))
    judged = cut(forward.decide_census(t, classified, clocks))
    outcomes = judged.select("seq", "kind", F.col("reason").isNull().alias("accepted"), "reason")
    events = judged.filter("reason IS NULL").select("seq", "event.*")
    if batches.writes_whole_tables(batch_id):
        snap.write_snapshot(forward.census_tables(t, events, clocks) | {"census_outcome": outcomes}, state_root, version)
    else:
        snap.write_snapshot({"census_outcome": outcomes}, state_root, version, _changed_rows(t, events, clocks))


def run_census_stream(spark: SparkSession, request_source: str, initial: Tables, state_root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the census stream over the request-log files at request_source."""
    reader = spark.readStream.schema(API_REQUEST)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(request_source).dropDuplicates(["seq"])

    apply = partial(apply_request_batch, initial=initial, state_root=state_root)
    return batches.start(stream, apply, state_root, checkpoint, available_now)


def census_status(spark: SparkSession, initial: Tables, state_root: str) -> DataFrame:
    """entity, id, status of every bed and doctor in the latest committed state."""
    t = current_state(spark, initial, state_root)
    return adm.entity_status({"bed": t.bed, "doctor": t.doctor})


def census_outcomes(spark: SparkSession, state_root: str) -> DataFrame:
    """Every request's outcome so far: seq, kind, accepted, reason."""
    return batches.read_all(spark, state_root, "census_outcome").select("seq", "kind", "accepted", "reason")
