"""Nested and exported records hold what the flat reports hold."""

import json
from collections import defaultdict

import pytest

from tests.conftest import sf_dir
from wardflow.operators import reports
from wardflow.plans import jobs
from wardflow.sources.tables import load_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nested_history_equals_the_flat_one(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    flat = defaultdict(list)
    for r in reports.patient_history(t).collect():
        flat[r.patient_id].append(tuple(r)[1:])
    nested = reports.patient_history_nested(t).collect()
    assert len(nested) == t.patient.count()
    assert all([tuple(h) for h in r.history] == flat.get(r.patient_id, []) for r in nested)


def test_more_admissions_are_listed_by_more_tasks(spark, monkeypatch):
    t = load_tables(spark, sf_dir("sf0.001"))
    want = sorted(reports.patient_history_nested(t).collect(), key=lambda r: r.patient_id)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) + 3
    monkeypatch.setattr(reports, "ADMISSIONS_A_TASK", -(-t.admission.count() // tasks), raising=False)
    nested = reports.patient_history_nested(t)
    used = -(-t.admission.count() // reports.ADMISSIONS_A_TASK)
    assert f", {used}), REPARTITION_BY_NUM" in nested._jdf.queryExecution().executedPlan().toString()
    assert sorted(nested.collect(), key=lambda r: r.patient_id) == want


def test_exported_records_equal_the_details(spark):
    want = {r.admission_id: r.asDict() for r in reports.admission_details(load_tables(spark, sf_dir("sf0.01"))).collect()}
    got = {r.admission_id: json.loads(r.record) for r in jobs.export_admission_records(spark, sf_dir("sf0.01")).collect()}
    assert got.keys() == want.keys()
    for key, record in got.items():
        text = {k: v.isoformat() if hasattr(v, "isoformat") else v for k, v in want[key].items()}
        assert record.keys() == text.keys()
        assert all(v == text[k] or k == "admission_date" and text[k].startswith(v) for k, v in record.items())


def test_estimated_reach_is_close(spark):
    t = load_tables(spark, sf_dir("sf0.01"))
    exact = defaultdict(set)
    for r in t.admission.select("doctor_id", "patient_id").collect():
        exact[r.doctor_id].add(r.patient_id)
    for r in jobs.approx_patient_reach(spark, sf_dir("sf0.01")).collect():
        doctor, estimate = r[0], r[1]
        assert abs(estimate - len(exact[doctor])) <= max(1, 0.05 * len(exact[doctor]))


def test_patient_sketches_grow_with_what_they_hold(spark):
    # Buffers of a fixed size, one for each doctor, are kept in rows; those that grow are objects.
    plan = jobs.approx_patient_reach(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate(keys=[doctor_id" in plan
