"""Continuous fatigue tracking from arriving admissions (Structured Streaming).

Admissions are read as a file stream with a watermark on admission_date: rows
arrive at most 48 hours out of event-time order, so once the watermark passes a
time no earlier admission can still come.  Only Critical admissions start a rest,
and a rest ends by the clock, so only their times go on.  Per doctor,
`applyInPandasWithState` buffers these until the watermark passes them, then replays
them in order through the same rule as the batch replay, keeping only the
kept Critical times of the last 12 hours and the open rest.  An event-time
timeout wakes a doctor's state when the watermark passes its oldest buffered
admission, even when no new rows arrive for that doctor.

Every episode emits 'fatigued' at its start and 'cleared' at its end (the end is
fixed when the episode starts).  Events are written by `foreachBatch` into
folders named by the batch id, so a restart from the checkpoint repeats nothing.
"""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from wardflow.functions.text import is_value
from wardflow.operators.fatigue import DoctorFatigue, FatigueRule
from wardflow.operators.reactions import micros
from wardflow.sources.schemas import ADMISSION

EVENT_SCHEMA = "doctor_id long, event string, event_time_us long"
STATE_SCHEMA = "buffer array<long>, recent array<long>, start long, until long"
LATENESS = "48 hours 1 minute"  # a row at the watermark itself would be dropped


def _make_handler(rule: FatigueRule):
    def handle(key, batches, state):
        (doctor,) = key
        if state.exists:
            buf, recent, start, until = state.get
            buf = list(buf or [])
        else:
            buf, recent, start, until = [], [], None, None
        for pdf in batches:
            buf.extend(pdf["t_us"].tolist())
        wm_us = state.getCurrentWatermarkMs() * 1000
        buf.sort()
        passed = bisect_left(buf, wm_us)
        ready, buf = buf[:passed], buf[passed:]
        fold = DoctorFatigue(rule)
        fold.recent.extend(recent or [])
        fold.start, fold.until = start, until
        out = []
        for t in ready:
            _, started = fold.step(t, True)
            if started:
                out.append((doctor, "fatigued", fold.start))
                out.append((doctor, "cleared", fold.until))
        low = (ready[-1] - rule.window_us) if ready else None
        kept = [x for x in fold.recent if low is None or x >= low]
        state.update((buf, kept, fold.start, fold.until))
        if buf:
            state.setTimeoutTimestamp(int(buf[0] // 1000) + 1)
        yield pd.DataFrame(out, columns=["doctor_id", "event", "event_time_us"])

    return handle


def admission_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The admission table read as a file stream with its declared schema."""
    reader = spark.readStream.schema(ADMISSION)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def fatigue_event_stream(admissions: DataFrame, patient: DataFrame, rule: FatigueRule | None = None) -> DataFrame:
    """doctor_id, event, event_time for every episode start and end."""
    rule = rule or FatigueRule()
    critical = patient.filter(is_value("emergency_level", "Critical")).select("patient_id").distinct()
    rows = admissions.withColumn("event_ts", F.col("admission_date").cast("timestamp")) \
        .withWatermark("event_ts", LATENESS) \
        .join(critical, "patient_id") \
        .select("doctor_id", "event_ts", micros("admission_date").alias("t_us"))
    return rows.groupBy("doctor_id").applyInPandasWithState(
        _make_handler(rule), EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def run_fatigue_stream(spark: SparkSession, source_path: str, patient: DataFrame, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the stream; events land in out_dir/events, one folder per batch."""
    events = fatigue_event_stream(admission_stream(spark, source_path, max_files_per_trigger), patient)

    def write_batch(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(f"{out_dir}/events/batch={batch_id}")

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """doctor_id, event, event_time for all events written so far."""
    ev = spark.read.parquet(f"{out_dir}/events")
    return ev.select("doctor_id", "event", F.timestamp_add(
        "MICROSECOND", F.col("event_time_us"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("event_time"))
