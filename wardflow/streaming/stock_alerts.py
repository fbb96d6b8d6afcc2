"""Continuous stock application and low-stock alerts (Structured Streaming).

Each micro-batch of the movement feed runs through the same fold as a whole feed
(`operators.stock`), starting from the quantities that the batch before it left.  The fold
spreads a busy item's movements over tasks, so no task needs a batch's share of one item at
once.  A batch's outcomes, its alerts, the stock rows that it moved and the notifications
that it adds are written as one snapshot version, which readers see whole or not at all.

Repeated deliveries are dropped by the stream itself, whose state holds the seqs seen so far.
Movements must arrive in seq order from batch to batch; within a batch any order will do.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import stock
from wardflow.session import cut
from wardflow.sources import snapshot as snap
from wardflow.sources.schemas import NOTIFICATION, STOCK_MOVEMENT
from wardflow.streaming import batches


def movement_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The movement feed as a stream with its declared schema, each movement once."""
    reader = spark.readStream.schema(STOCK_MOVEMENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_path).dropDuplicates(["seq"])


def apply_movement_batch(batch: DataFrame, batch_id: int, version: str, resource_catalog: DataFrame, out_dir: str) -> None:
    """Apply one micro-batch of new movements to the committed stock."""
    t = snap.read_snapshot(batch.sparkSession, out_dir).replace(resource_catalog=resource_catalog)
    outcomes = cut(stock.movement_outcomes(t, batch))
    alerts = cut(stock.alerts_from_outcomes(outcomes, t.resource_catalog, t.inventory))
    tables = {"outcomes": outcomes, "alerts": alerts}
    changes = {"notification": stock.numbered_notifications(alerts, t.notification).drop("seq")}
    if batches.writes_whole_tables(batch_id):
        tables |= stock.new_inventory(t, outcomes)
    else:
        moved = outcomes.filter("accepted").select("inventory_id").distinct()
        changes |= stock.new_inventory(t.replace(inventory=t.inventory.join(moved, "inventory_id", "left_semi")), outcomes)
    snap.write_snapshot(tables, out_dir, version, changes)


def run_stock_alert_stream(spark: SparkSession, feed_path: str, inventory: DataFrame, resource_catalog: DataFrame,
                           out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True, notification: DataFrame | None = None):
    """Start (or resume) the stream; its versions land in `out_dir`.

    The first one holds the stored rows of `inventory` and `notification`, which later runs
    don't read again.  Returns the StreamingQuery.
    """
    if not snap.committed_versions(spark, out_dir, "a"):
        notification = spark.createDataFrame([], NOTIFICATION) if notification is None else notification
        stored = {"inventory": inventory, "notification": notification}
        snap.write_snapshot(stored, out_dir, f"a{snap.new_version_id()}")
    apply = partial(apply_movement_batch, resource_catalog=resource_catalog, out_dir=out_dir)
    return batches.start(movement_stream(spark, feed_path, max_files_per_trigger), apply, out_dir, checkpoint, available_now)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts written so far (the notification rows to append)."""
    return batches.read_all(spark, out_dir, "alerts")


def read_notifications(spark: SparkSession, out_dir: str) -> DataFrame:
    """The notification table with all alerts so far."""
    return snap.read_snapshot(spark, out_dir).notification


def read_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """All movement outcomes written so far."""
    return batches.read_all(spark, out_dir, "outcomes")


def stock_now(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stock rows as the latest committed batch left them."""
    return snap.read_snapshot(spark, out_dir).inventory
