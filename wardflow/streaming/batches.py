"""Snapshot versions that streams write, one for each micro-batch."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardflow.session import temporary_cuts
from wardflow.sources import snapshot as snap

#: So many batches write changed rows before one writes its tables whole again.
COMPACT_EVERY = 50


def _prefix(batch_id: int) -> str:
    return f"b{batch_id:012d}-"


def writes_whole_tables(batch_id: int) -> bool:
    return batch_id % COMPACT_EVERY == COMPACT_EVERY - 1


def start(stream: DataFrame, apply: Callable[[DataFrame, int, str], None], state_root: str, checkpoint: str,
          available_now: bool) -> StreamingQuery:
    """Run `apply(batch, batch id, version)` on every micro-batch that has no committed version yet.

    `apply` writes its results under `state_root` as that version.  What a batch left that
    failed before its commit is never read, and its retry gets a new version id.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if snap.committed_versions(spark, state_root, _prefix(batch_id)):
            return
        with temporary_cuts(spark):
            apply(batch, batch_id, _prefix(batch_id) + uuid.uuid4().hex[:8])

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_all(spark: SparkSession, state_root: str, name: str) -> DataFrame:
    """The rows that all committed batches wrote to `name`."""
    versions = snap.committed_versions(spark, state_root, "b")
    return spark.read.parquet(*(f"{snap.version_path(state_root, v)}/{name}" for v in versions))
