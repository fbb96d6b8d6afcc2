"""Snapshot versions, layout upgrade, schema checks and dense numbering."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from wardflow.functions.sequence import number_rows
from wardflow.sources import snapshot as snap
from wardflow.sources.schemas import BED
from wardflow.sources.tables import LOAD_SNAPSHOT_SQL, SchemaMismatch, Tables, load_snapshot, load_tables, read_table


def test_snapshot_round_trip_and_latest_version(spark, scratch_dir):
    t = load_tables(spark, sf_dir("sf0.001"))
    root = os.path.join(scratch_dir, "snap")
    v1, counts = snap.write_snapshot({"bed": t.bed, "ward": t.ward}, root)
    assert {r.table_name: r.rows for r in counts.collect()} == {"bed": t.bed.count(), "ward": t.ward.count()}
    back = snap.read_snapshot(spark, root)
    assert sorted(back["bed"].collect()) == sorted(t.bed.collect())
    v2, _ = snap.write_snapshot({"bed": t.bed.limit(3)}, root)
    assert v2 > v1
    latest = snap.read_snapshot(spark, root)
    assert latest["bed"].count() == 3 and latest["ward"].count() == t.ward.count()
    # A version without its commit marker is invisible to readers.
    t.bed.limit(1).write.parquet(os.path.join(root, "version=99999999T999999999999-partial", "bed"))
    assert snap.read_snapshot(spark, root)["bed"].count() == 3


def test_upgrade_from_older_layout(spark):
    t = load_tables(spark, sf_dir("sf0.001"))
    up = snap.upgrade_schema(snap.older_layout(t))
    got = up["admission"].select("admission_id", "admission_date").collect()
    want = t.admission.select("admission_id", F.to_date("admission_date").cast("timestamp_ntz")).collect()
    assert sorted(got) == sorted(want)
    assert up["doctor"].filter(F.col("fatigued_until").isNotNull()).count() == 0
    assert {r.role for r in up["users"].select("role").distinct().collect()} == {"admin"}
    assert up["notification"].count() == 0


def test_load_snapshot_counts_every_table(spark):
    rows = {r.table_name: r.rows for r in load_snapshot(spark, sf_dir("sf0.001")).collect()}
    assert len(rows) == 12 and rows["stock_movement"] > 0


def test_schema_mismatch_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad_bed")
    spark.range(3).withColumnRenamed("id", "bed_id").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "bed")


def test_number_rows_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("g"))
    got = number_rows(df, ["k"], ["g"], name="n", partitions=7).select("g", "k", "n").collect()
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("k"))).select("g", "k", "n").collect()
    assert sorted(got) == sorted(want)


def test_snapshot_counts_match_sql(spark):
    from tests.oracle import assert_same, duck

    path = sf_dir("sf0.01")
    con = duck(path)
    assert_same(load_snapshot(spark, path), con, LOAD_SNAPSHOT_SQL)
    up = snap.upgrade_schema(snap.older_layout(load_tables(spark, path)))["admission"]
    assert_same(up.select("admission_id", "admission_date"), con, snap.UPGRADE_SCHEMA_SQL)


def test_changes_are_put_over_the_last_whole_table(spark, scratch_dir):
    root = f"{scratch_dir}/snapshot"
    rows = lambda *pairs: spark.createDataFrame([(i, "ICU", status, 1) for i, status in pairs], BED)
    base = Tables(spark, None, {"bed": rows((1, "Available"), (2, "Available"))})
    read = lambda version=None: sorted((r.bed_id, r.status) for r in snap.read_snapshot(spark, root, version, base)["bed"].collect())
    first, _ = snap.write_snapshot({}, root, changes={"bed": rows((2, "Occupied"), (3, "Occupied"))})
    snap.write_snapshot({}, root, changes={"bed": rows((2, None))})
    rows((1, "Failed")).write.parquet(f"{root}/version=9-failed/changes/bed")  # never committed
    assert read() == [(1, "Available"), (2, None), (3, "Occupied")]
    assert read(first) == [(1, "Available"), (2, "Occupied"), (3, "Occupied")]
    snap.write_snapshot({"bed": rows((7, "Available"))}, root)
    assert read() == [(7, "Available")]
    _, counts = snap.write_snapshot({}, root, changes={"bed": rows((8, "Available"))})
    assert read() == [(7, "Available"), (8, "Available")] and [tuple(r) for r in counts.collect()] == [("bed", 1)]
