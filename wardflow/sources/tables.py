"""Typed scans of the snapshot tables.

Each table is one Parquet file (or folder) named after the table.  The file's own
schema is checked against the declared one before the scan, so a renamed column
or a changed type fails the job instead of silently reading nulls.  The scan
itself uses the declared schema, so Catalyst prunes columns and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.schemas import ALL_TABLES


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(root: str, name: str) -> str:
    """Path of table `name` under snapshot folder `root` (file or folder form)."""
    file_form = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(file_form):
        return file_form
    return os.path.join(root, name)


def read_table(spark: SparkSession, path: str, name: str, check: bool = True) -> DataFrame:
    """Read one table with its declared schema, failing on a schema mismatch."""
    declared = ALL_TABLES[name]
    if check:
        found = spark.read.parquet(path).schema
        want = [(f.name, f.dataType) for f in declared.fields]
        got = [(f.name, f.dataType) for f in found.fields]
        if want != got:
            raise SchemaMismatch(f"{name} at {path}: expected {want}, found {got}")
    return spark.read.schema(declared).parquet(path)


class Tables:
    """A bundle of named DataFrames: the snapshot tables and, optionally, the feeds.

    Tables are loaded lazily on first use, so an operator that reads three tables
    only scans three files.  `replace` returns a new bundle with some tables swapped,
    which is how bulk changes hand their results to the next operator.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None, check: bool = True):
        self.spark = spark
        self.root = root
        self.check = check
        self._frames = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, table_path(self.root, name), name, self.check)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged, self.check)

    def names(self):
        return list(ALL_TABLES)


def load_tables(spark: SparkSession, root: str, check: bool = True) -> Tables:
    """The snapshot at `root` as a lazily loaded bundle of typed DataFrames."""
    return Tables(spark, root, check=check)


def load_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read all twelve tables with their declared schemas and count the rows read.

    One row per table: table_name, rows.  Any table whose stored columns or types
    differ from the declaration raises SchemaMismatch.
    """
    tables = load_tables(spark, root, check=True)
    counts = [
        tables[name].groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in ALL_TABLES
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


LOAD_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows FROM {name}" for name in ALL_TABLES
)
