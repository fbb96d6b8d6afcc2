"""Session-level helpers: the shared checkpoint and output folders, lineage cuts.

Both folders come from the session (`spark.checkpoint.dir`, `spark.wardflow.output.dir`)
and must be shared by the cluster.  Results go below the first one if the second is unset.
Only when Spark runs in local mode, on one machine, and the first is unset does the library
make a fresh scratch folder of its own for the session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.wardflow.output.dir"

# The tables written by `cut` since the innermost `temporary_cuts` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    Iterative and stateful jobs cut lineage there so that a lost executor costs one
    stage, not a replay from the sources.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        found = tempfile.mkdtemp(prefix="wardflow-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return sc.getCheckpointDir() or found


def output_root(spark: SparkSession) -> str:
    """The folder jobs write their results under: spark.wardflow.output.dir, or if that is unset a
    folder of its own in the cluster's shared checkpoint folder."""
    return spark.conf.get(OUTPUT_CONF, None) or f"{checkpoint_dir(spark).rstrip('/')}/wardflow-output"


def cut(df: DataFrame, compression: str = "none") -> DataFrame:
    """Materialise `df` as a table in the shared checkpoint folder and read it back.

    The result is a plain Parquet scan: its plan keeps nothing of the lineage, so an
    iterative job's plans stay the same size from round to round, and a lost
    executor never forces a recomputation from the sources.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/wardflow-cut/{uuid.uuid4().hex}"
    if _written.get() is not None:
        _written.get().append(path)
    df.write.mode("errorifexists").option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_packed(df: DataFrame) -> DataFrame:
    """As `cut`, compressed: for jobs that cut many tables of narrow rows, whose writes add up."""
    return cut(df, "zstd")


@contextmanager
def temporary_cuts(spark: SparkSession) -> Iterator[None]:
    """Removes at its end the tables that `cut` wrote inside it.

    For jobs that write their results: no DataFrame made inside may be read afterwards.
    """
    written: list[str] = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
        for name in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
