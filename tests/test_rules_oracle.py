"""Trigger and fatigue rules equal their reference SQL run by DuckDB."""

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same, duck
from wardflow.operators import reactions as X
from wardflow.sources.tables import load_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_match_sql(spark, folder):
    path = sf_dir(folder)
    t = load_tables(spark, path)
    con = duck(path)
    assert_same(X.detect_fatigue(t), con, X.DETECT_FATIGUE_SQL)
    assert_same(X.expire_fatigue(t.doctor).select("doctor_id", "availability_status", "fatigued_until"), con,
                X.EXPIRE_FATIGUE_SQL)
    assert_same(X.admission_effects(t)[1], con, X.ADMISSION_EFFECTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_match_sql(spark, folder):
    from wardflow.operators import changes as C

    path = sf_dir(folder)
    t = load_tables(spark, path)
    con = duck(path)
    assert_same(X.discharge_effects(t)[1], con, X.DISCHARGE_EFFECTS_SQL)
    assert_same(C.reset_census(t)[1], con, C.RESET_CENSUS_SQL)
    assert_same(C.consolidate_hospitals(t)[1], con, C.CONSOLIDATE_HOSPITALS_SQL)
    assert_same(C.provision_accounts(t), con, C.PROVISION_ACCOUNTS_SQL)
