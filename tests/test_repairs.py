"""Cleaning a snapshot and merging stock: made-up rows, and laws on the test tables."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from wardflow.operators import audits, repairs
from wardflow.sources.schemas import INVENTORY, RESOURCE_CATALOG
from wardflow.sources.tables import Tables, load_tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_rows_break_no_rule(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    judged = repairs.judge_snapshot(t)
    clean = t.replace(**{name: rows.filter("reason is null").drop("reason") for name, rows in judged.items()})
    assert audits.check_row_constraints(clean).isEmpty()
    assert audits.check_foreign_keys(clean).isEmpty()
    for name, rows in judged.items():
        assert rows.count() == t[name].count()
    # Whatever fails an audit is refused for that, not for its parents.
    own = {(r.table_name, r.key) for r in audits.check_row_constraints(t).collect()}
    missing = {(r.table_name, r.key) for r in audits.check_foreign_keys(t).collect()}
    reasons = {}
    for r in repairs.refused_rows(judged).collect():
        reasons.setdefault(r.reason, set()).add((r.table_name, None if r.id is None else str(r.id)))
    assert reasons.get("own_rule", set()) == own
    assert missing - own <= reasons.get("missing_parent", set()) <= missing
    # A ward is refused for its parent exactly when its hospital is refused.
    bad = {r.hospital_id for r in judged["hospital"].filter("reason is not null").collect()}
    for r in judged["ward"].filter("reason is null or reason = 'refused_parent'").collect():
        assert (r.reason is not None) == (r.hospital_id in bad)


def test_merge_made_up_stock(spark):
    catalog = [(401, "Saline"), (402, "sálINE"), (403, "Saline "), (404, None), (405, None)]
    stock = [(1, 5, 1, 1, 402), (2, -3, 9, 1, 401), (3, 7, 2, 2, 402), (4, 1, 1, 1, 403), (5, 2, 1, 1, 999),
             (6, 1, 1, 1, 404), (7, 1, 1, 1, 405)]
    t = Tables(spark, None, {"resource_catalog": spark.createDataFrame(catalog, RESOURCE_CATALOG),
                             "inventory": spark.createDataFrame(stock, INVENTORY)})
    tables, rows = repairs.merge_stock(t)
    assert sorted(tuple(r) for r in rows.collect()) == [
        (1, 1, 401, 2), (2, 1, 401, 2), (3, 3, 401, 7), (4, 4, 403, 1), (5, 5, 999, 2), (6, 6, 404, 1), (7, 7, 405, 1)]
    assert sorted(r.resource_id for r in tables["resource_catalog"].collect()) == [401, 403, 404, 405]
    assert tuple(tables["inventory"].filter("inventory_id = 1").first()) == (1, 2, 9, 1, 401)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merging_keeps_the_total_and_ends(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    tables, rows = repairs.merge_stock(t)

    def total(stock):
        return {tuple(r) for r in stock.groupBy("hospital_id").agg(F.sum("quantity")).collect()}

    assert total(tables["inventory"]) == total(t.inventory)
    assert rows.count() == t.inventory.count()
    assert repairs.merge_stock(t.replace(**tables))[1].filter("inventory_id != kept_id").isEmpty()
