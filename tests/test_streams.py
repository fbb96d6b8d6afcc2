"""Streams equal their batch forms across micro-batches and a stop and restart."""

import os

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from wardflow.operators import fatigue as FT
from wardflow.operators import stock as S
from wardflow.sources.tables import load_tables
from wardflow.streaming import batches
from wardflow.streaming import fatigue as SF
from wardflow.streaming import stock_alerts as SA


def _land(df, col, folder, pieces, start=0):
    """Split df by `col` into `pieces` files under folder (arrival in that order)."""
    bounds = df.approxQuantile(col, [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(pieces):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col(col) > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col(col) <= edges[i + 1])
        yield i, part


def test_stock_alert_stream_survives_restart(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_EVERY", 3)
    t = load_tables(spark, sf_dir("sf0.01"))
    landing = os.path.join(scratch_dir, "landing")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    parts = list(_land(t.stock_movement, "seq", landing, 4))
    for i, part in parts[:2]:
        part.coalesce(1).write.parquet(os.path.join(landing, f"piece={i:03d}"))
    SA.run_stock_alert_stream(spark, f"{landing}/*", t.inventory, t.resource_catalog, out, ckpt,
                              max_files_per_trigger=1).awaitTermination()
    first = SA.read_alerts(spark, out).count()
    for i, part in parts[2:]:
        part.coalesce(1).write.parquet(os.path.join(landing, f"piece={i:03d}"))
    SA.run_stock_alert_stream(spark, f"{landing}/*", t.inventory, t.resource_catalog, out, ckpt,
                              max_files_per_trigger=1).awaitTermination()
    got = SA.read_alerts(spark, out)
    want = S.low_stock_alerts(t)
    assert first <= got.count()
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())
    outcomes = SA.read_outcomes(spark, out).select("seq", "accepted", "reason", "new_quantity")
    batch = S.apply_stock_movements(t)[1].select("seq", "accepted", "reason", "new_quantity")
    assert sorted(outcomes.collect()) == sorted(batch.collect())
    stock = S.apply_stock_movements(t)[0]["inventory"]
    assert sorted(SA.stock_now(spark, out).collect()) == sorted(stock.collect())


def test_fatigue_stream_equals_replay(spark, scratch_dir):
    t = load_tables(spark, sf_dir("sf0.01"))
    landing = os.path.join(scratch_dir, "landing")
    for i, part in _land(t.admission, "admission_id", landing, 3):
        part.coalesce(1).write.parquet(os.path.join(landing, f"piece={i:03d}"))
    # End-of-feed heartbeat row, made up for the test: it only advances the watermark.
    t.admission.agg(F.max("admission_date").alias("m")).select(
        F.lit(-1).cast("bigint").alias("admission_id"),
        (F.col("m") + F.expr("INTERVAL 49 HOURS")).alias("admission_date"),
        F.lit(None).cast("date").alias("discharge_date"), F.lit(None).cast("string").alias("status"),
        F.lit(-1).cast("bigint").alias("patient_id"), F.lit(-1).cast("bigint").alias("doctor_id"),
        F.lit(-1).cast("bigint").alias("bed_id")).coalesce(1).write.parquet(os.path.join(landing, "piece=999"))
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    SF.run_fatigue_stream(spark, f"{landing}/*", t.patient, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in SF.read_events(spark, out).collect())
    eps = FT.fatigue_episodes(t).collect()
    want = sorted([(e.doctor_id, "fatigued", e.start) for e in eps] + [(e.doctor_id, "cleared", e.until) for e in eps])
    assert got == want


def test_fatigue_stream_keeps_state_only_for_critical_admissions(spark, scratch_dir):
    patient = spark.createDataFrame([(1, " critical"), (2, "Low")], "patient_id long, emergency_level string")
    rows = spark.range(30).select(
        F.col("id").alias("admission_id"), F.when(F.col("id") < 5, 1).otherwise(2).cast("long").alias("patient_id"),
        F.when(F.col("id") < 10, 7).otherwise(F.col("id")).cast("long").alias("doctor_id"), F.lit(1).cast("long").alias("bed_id"),
        F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, if(id = 29, 9, 0), 0, id)").alias("admission_date"),
        F.lit(None).cast("date").alias("discharge_date"), F.lit("Active").alias("status"))
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    rows.write.parquet(f"{landing}/feed")
    query = SF.run_fatigue_stream(spark, f"{landing}/*", patient, out, os.path.join(scratch_dir, "ckpt"))
    query.awaitTermination()
    assert max(op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"]) == 1
    events = sorted((r.doctor_id, r.event, str(r.event_time)) for r in SF.read_events(spark, out).collect())
    assert events == [(7, "cleared", "2024-01-01 08:04:00"), (7, "fatigued", "2024-01-01 00:04:00")]
