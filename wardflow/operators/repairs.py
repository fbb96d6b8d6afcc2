"""Repairs of a stored snapshot: rows that break its rules are set aside with all that hangs
on them, and stock that is tracked twice is merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.audits import FOREIGN_KEYS, row_rules
from wardflow.operators.changes import fold_name
from wardflow.session import cut
from wardflow.sources.schemas import KEYS
from wardflow.sources.tables import Tables

# Every table comes after those that it refers to.
PARENTS_FIRST = ["hospital", "ward", "bed", "doctor", "patient", "resource_catalog", "admission", "inventory"]


def judge_snapshot(t: Tables) -> dict[str, DataFrame]:
    """Each table's rows with `reason`: null for a sound row, else the first that applies of
    'own_rule' (it breaks a rule for single rows), 'missing_parent' (it names a key that is
    not there) and 'refused_parent' (it names a refused row).  Null references are sound.
    Where several rows share a key, one refused row is enough to refuse what names the key.
    """
    judged = {}
    for table in PARENTS_FIRST:
        rows = t[table]
        broken = F.lit(False)
        for _, rule in row_rules().get(table, []):
            broken = broken | F.coalesce(rule, F.lit(False))
        missing = refused = F.lit(False)
        for i, (_, column, parent, key) in enumerate(fk for fk in FOREIGN_KEYS if fk[0] == table):
            parents = judged[parent].groupBy(F.col(key).alias(column)).agg(
                F.max(F.col("reason").isNotNull()).alias(f"_refused{i}"))
            rows = rows.join(parents, column, "left")
            missing = missing | (F.col(column).isNotNull() & F.col(f"_refused{i}").isNull())
            refused = refused | F.coalesce(f"_refused{i}", F.lit(False))
        reason = F.when(broken, "own_rule").when(missing, "missing_parent").when(refused, "refused_parent")
        judged[table] = cut(rows.select(*t[table].columns, reason.alias("reason")))
    return judged


def refused_rows(judged: dict[str, DataFrame]) -> DataFrame:
    """table_name, id, reason of every refused row."""
    out = None
    for table, rows in judged.items():
        part = rows.filter(F.col("reason").isNotNull()).select(
            F.lit(table).alias("table_name"), F.col(KEYS[table]).alias("id"), "reason")
        out = part if out is None else out.unionByName(part)
    return out


def merge_stock(t: Tables):
    """One catalogue entry per resource name, and one stock row per hospital and resource.

    Names are compared ignoring case and accents, but not spaces; a null name equals no other.
    The lowest id of a group stays.  Its stock row gets the sum of all quantities and the
    highest threshold, so that no alert comes later than before; a sum that the column cannot
    hold stops the job.  Rows without a hospital or resource stay as they are.

    Returns (new resource_catalog and inventory, one row per stored stock row: inventory_id,
    kept_id, resource_id, merged_quantity).
    """
    named = t.resource_catalog.withColumn("k", fold_name("resource_name"))
    kept = named.filter(F.col("k").isNotNull()).groupBy("k").agg(F.min("resource_id").alias("kept_resource"))
    named = named.join(kept, "k", "left").withColumn("kept_resource", F.coalesce("kept_resource", "resource_id"))
    catalog = named.filter(F.col("resource_id") == F.col("kept_resource")).select(*t.resource_catalog.columns)

    renamed = named.groupBy("resource_id").agg(F.min("kept_resource").alias("kept_resource"))
    stock = cut(t.inventory.join(renamed, "resource_id", "left").withColumn(
        "resource_id", F.coalesce("kept_resource", "resource_id")).select(*t.inventory.columns))
    tracked = F.col("hospital_id").isNotNull() & F.col("resource_id").isNotNull()
    merged = cut(stock.filter(tracked).groupBy("hospital_id", "resource_id").agg(
        F.min("inventory_id").alias("kept_id"), F.sum("quantity").alias("merged_quantity"),
        F.max("threshold_level").alias("threshold_level")))
    inventory = merged.select(
        F.col("kept_id").alias("inventory_id"), F.col("merged_quantity").cast("int").alias("quantity"),
        "threshold_level", "hospital_id", "resource_id",
    ).unionByName(stock.filter(~tracked))
    rows = stock.join(merged.drop("threshold_level"), ["hospital_id", "resource_id"], "left").select(
        "inventory_id", F.coalesce("kept_id", "inventory_id").alias("kept_id"), "resource_id",
        F.coalesce("merged_quantity", F.col("quantity").cast("bigint")).alias("merged_quantity"))
    return {"resource_catalog": catalog, "inventory": inventory}, rows
