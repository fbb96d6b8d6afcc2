"""Dense 1-based numbering in a given order, without a single-task window.

`row_number()` over an unpartitioned window moves every row to one task.  Here the
rows are range-partitioned on the ordering keys and sorted within partitions;
each partition counts its rows per group (a table of at most partitions x groups
rows, small enough to broadcast), running offsets over that table give each
partition's first number, and every row adds its position inside the partition.
The numbered rows are cut from their lineage first so both passes see the same
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.session import cut


def number_rows(df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None, name: str = "n",
                partitions: int | None = None) -> DataFrame:
    """`df` plus column `name`: 1, 2, ... in `order_cols` order within each group."""
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group_cols + list(order_cols)
    ranged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = cut(ranged)
    stats = ranged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    numbered = ranged.join(F.broadcast(stats), ["_pid", *group_cols])
    return numbered.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")).drop(
        "_pid", "_mid", "_cnt", "_first", "_offset"
    )
