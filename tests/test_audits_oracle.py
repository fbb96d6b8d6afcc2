"""Each audit equals its reference SQL run by DuckDB over the same tables."""

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same, duck
from wardflow.operators import audits as A
from wardflow.sources.tables import load_tables

CASES = [
    ("check_primary_keys", A.check_primary_keys, A.CHECK_PRIMARY_KEYS_SQL),
    ("check_foreign_keys", A.check_foreign_keys, A.CHECK_FOREIGN_KEYS_SQL),
    ("check_row_constraints", A.check_row_constraints, A.CHECK_ROW_CONSTRAINTS_SQL),
    ("check_domains", A.check_domains, A.CHECK_DOMAINS_SQL),
    ("check_exclusivity", A.check_exclusivity, A.CHECK_EXCLUSIVITY_SQL),
    ("check_assignments", A.check_assignments, A.CHECK_ASSIGNMENTS_SQL),
    ("check_status_drift", A.check_status_drift, A.CHECK_STATUS_DRIFT_SQL),
    ("integrity_report", A.integrity_report, A.INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_audit_matches_sql(spark, folder, name, fn, sql):
    path = sf_dir(folder)
    assert_same(fn(load_tables(spark, path)), duck(path), sql)
