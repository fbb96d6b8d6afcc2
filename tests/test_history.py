"""Capacity reports against their reference SQL, and burn rates against the stock fold."""

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same, duck
from wardflow.operators import history, stock
from wardflow.sources.tables import load_tables

CASES = [
    (history.bed_turnover, history.BED_TURNOVER_SQL),
    (history.readmission_report, history.READMISSION_REPORT_SQL),
    (history.occupancy_history, history.OCCUPANCY_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("report", "sql"), CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_report_matches_sql(spark, folder, report, sql):
    assert_same(report(load_tables(spark, sf_dir(folder))), duck(sf_dir(folder)), sql)


def test_burn_rates(spark):
    t = load_tables(spark, sf_dir("sf0.001"))
    moves = {r.seq: r for r in t.stock_movement.collect()}
    dates = [r.ts.date() for r in moves.values()]
    days = (max(dates) - min(dates)).days + 1
    left = {r.inventory_id: r.quantity for r in t.inventory.collect()}
    used = dict.fromkeys(left, 0)
    for r in sorted(stock.movement_outcomes(t).where("accepted").collect()):
        left[r.inventory_id] = r.new_quantity
        used[r.inventory_id] += moves[r.seq].amount if moves[r.seq].action == "use" else 0
    got = {r.inventory_id: (r.used, r.use_per_day, r.cover_days) for r in history.stock_burn_rate(t).collect()}
    assert sum(used.values()) > 0 and set(got) == set(left)
    for i, (total, rate, cover) in got.items():
        assert (total, rate) == (used[i], pytest.approx(used[i] / days))
        assert cover == (pytest.approx(left[i] / rate) if rate > 0 else None)
