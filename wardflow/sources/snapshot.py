"""Snapshot versions, schema upgrade and JSON export.

A snapshot is a folder of versions.  Writing a version puts every changed table
into `<root>/version=<id>/<table>` and then creates the commit marker
`<root>/version=<id>/_commit`; readers take the latest version that has a marker,
so they see a version whole or not at all, and a version is never overwritten
while someone reads it.  Version ids sort by creation time.  Tables a version does
not contain are read from the latest earlier version that has them, so a change
that touches one table writes one table.

A version may also hold only the new and changed rows of a table, in
`<root>/version=<id>/changes/<table>`.  Readers put them over the rows of the same keys, so
a writer that commits often writes little.  Now and then it should write a table whole,
which keeps the number of change sets that readers merge small.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.schemas import ADMISSION, ALL_TABLES, NOTIFICATION
from wardflow.sources.tables import Tables

MARKER = "_commit"


def new_version_id() -> str:
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _store(spark: SparkSession, path: str) -> tuple:
    """The store that holds `path`, and the path, as Hadoop objects."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def _exists(spark: SparkSession, path: str) -> bool:
    store, at = _store(spark, path)
    return store.exists(at)


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/version={version}"


def committed_versions(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Committed version ids under `root` that begin with `prefix`, oldest first."""
    store, at = _store(spark, root)
    names = [status.getPath().getName() for status in store.listStatus(at)] if store.exists(at) else []
    versions = sorted(name.removeprefix("version=") for name in names if name.startswith(f"version={prefix}"))
    return [v for v in versions if _exists(spark, f"{version_path(root, v)}/{MARKER}")]


def write_snapshot(tables: dict[str, DataFrame], root: str, version: str | None = None,
                   changes: dict[str, DataFrame] | None = None) -> tuple[str, DataFrame]:
    """Write `tables`, and of `changes` only the new and changed rows, as one new committed version under `root`.

    Returns (version id, per-table row counts written) with counts read back from
    the written files.
    """
    if not tables and not changes:
        raise ValueError("nothing to write")
    version = version or new_version_id()
    base = version_path(root, version)
    written = {name: (df, f"{base}/{name}") for name, df in tables.items()}
    written |= {name: (df, f"{base}/changes/{name}") for name, df in (changes or {}).items()}
    spark = next(iter(written.values()))[0].sparkSession
    counts = None
    for name, (df, path) in written.items():
        df.write.mode("errorifexists").parquet(path)
        c = spark.read.schema(df.schema).parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    store, marker = _store(spark, f"{base}/{MARKER}")
    store.create(marker, False).close()
    return version, counts


def read_snapshot(spark: SparkSession, root: str, version: str | None = None, base: Tables | None = None) -> Tables:
    """The tables of the latest committed version (or `version`): each table from the newest version at or
    before it that has it whole, with the changes of later ones.

    `base` is what the first version was made from: the tables that no version has whole.
    """
    versions = [v for v in committed_versions(spark, root) if version is None or v <= version]
    if not versions and base is None:
        raise FileNotFoundError(f"no committed version under {root}")
    frames = {}
    for name in ALL_TABLES:
        whole, changes = None, []
        for v in reversed(versions):
            if _exists(spark, f"{version_path(root, v)}/{name}"):
                whole = spark.read.schema(ALL_TABLES[name]).parquet(f"{version_path(root, v)}/{name}")
                break
            if _exists(spark, f"{version_path(root, v)}/changes/{name}"):
                changes.append(f"{version_path(root, v)}/changes/{name}")
        if whole is None and changes:
            whole = spark.createDataFrame([], ALL_TABLES[name]) if base is None else base[name]
        if whole is not None:
            frames[name] = _with_changes(whole, changes, name)
    return Tables(spark, None, frames) if base is None else base.replace(**frames)


def _with_changes(whole: DataFrame, changes: list[str], name: str) -> DataFrame:
    """The rows of `whole` under those in the folders `changes`, of which the newest version's count."""
    if not changes:
        return whole
    columns = ALL_TABLES[name].fieldNames()
    rows = whole.sparkSession.read.schema(ALL_TABLES[name]).parquet(*changes)
    version = F.regexp_extract("_metadata.file_path", r"/version=([^/]+)/changes/", 1)
    newest = rows.groupBy(columns[0]).agg(F.max_by(F.struct(*columns[1:]), version).alias("row")).select(columns[0], "row.*")
    return whole.join(newest, columns[0], "left_anti").select(*columns).unionByName(newest)


# --------------------------------------------------------------------------- older layout

def older_layout(t: Tables) -> dict[str, DataFrame]:
    """The tables in the older layout: date-only admissions, no fatigue column, no
    account roles or doctor links, and no notification table."""
    return {
        "admission": t.admission.withColumn("admission_date", F.to_date("admission_date")),
        "doctor": t.doctor.drop("fatigued_until"),
        "users": t.users.select("username", "created_at"),
    }


def upgrade_schema(old: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Bring older-layout tables to the current layout: admission_date becomes a
    datetime (midnight of the date), doctors get a null fatigued_until, accounts
    get role 'admin' and a null doctor_id, and an empty notification table exists."""
    spark = next(iter(old.values())).sparkSession
    admission = old["admission"].withColumn("admission_date", F.col("admission_date").cast("timestamp_ntz"))
    doctor = old["doctor"]
    if "fatigued_until" not in doctor.columns:
        doctor = doctor.withColumn("fatigued_until", F.lit(None).cast("timestamp_ntz"))
    users = old["users"]
    if "role" not in users.columns:
        users = users.withColumn("role", F.lit("admin"))
    if "doctor_id" not in users.columns:
        users = users.withColumn("doctor_id", F.lit(None).cast("bigint"))
    notification = old.get("notification")
    if notification is None:
        notification = spark.createDataFrame([], NOTIFICATION)
    return {
        "admission": admission.select(*ADMISSION.fieldNames()),
        "doctor": doctor.select(*ALL_TABLES["doctor"].fieldNames()),
        "users": users.select(*ALL_TABLES["users"].fieldNames()),
        "notification": notification,
    }


# --------------------------------------------------------------------------- export

def json_records(df: DataFrame, key: str) -> DataFrame:
    """key plus `record`: each row as one JSON object (nulls kept, Unicode kept;
    timestamps as YYYY-MM-DDTHH:MM:SS, dates as YYYY-MM-DD)."""
    return df.select(
        key,
        F.to_json(
            F.struct(*[F.col(c) for c in df.columns]),
            {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss", "dateFormat": "yyyy-MM-dd"},
        ).alias("record"),
    )


def export_json(df: DataFrame, path: str) -> None:
    """Write the rows as JSON lines, one object per row, nulls written as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss"
    ).option("dateFormat", "yyyy-MM-dd").json(path)


UPGRADE_SCHEMA_SQL = """
SELECT admission_id, CAST(CAST(admission_date AS DATE) AS TIMESTAMP) AS admission_date FROM admission
"""

WRITE_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows FROM {name}"
    for name in ["hospital", "ward", "bed", "doctor", "patient", "admission", "resource_catalog", "inventory",
                 "notification", "users"]
)
