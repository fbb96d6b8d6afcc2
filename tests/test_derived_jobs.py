"""Jobs that combine operators, against plain Python over the collected tables."""

import datetime
from collections import Counter, defaultdict

import pytest

from tests.conftest import sf_dir
from tests.forward_model import Service
from tests.models import BEDS, SPEC, admit_model, fatigue_model, norm, stock_model
from wardflow.operators import admissions, changes
from wardflow.plans import jobs
from wardflow.sources.requests import classify, commands_of
from wardflow.sources.tables import load_tables

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, sf_dir(FOLDER))


@pytest.fixture(scope="module")
def rows(t):
    names = ["hospital", "ward", "bed", "doctor", "patient", "admission", "resource_catalog", "inventory", "notification"]
    return {name: [r.asDict() for r in t[name].collect()] for name in names}


@pytest.fixture(scope="module")
def requests(t):
    return [r.asDict() for r in classify(t.api_request.dropDuplicates(["seq"])).collect()]


@pytest.fixture(scope="module")
def moved(t, rows):
    """seq -> (inventory_id, accepted, reason, new quantity, old quantity)."""
    stock = {r["inventory_id"]: (r["quantity"], r["threshold_level"]) for r in rows["inventory"]}
    return stock_model([r.asDict() for r in t.stock_movement.collect()], stock, most=2**31 - 1)


def final_quantities(rows, moved):
    quantity = {r["inventory_id"]: r["quantity"] for r in rows["inventory"]}
    quantity.update({item: new for _, (item, accepted, _, new, _) in sorted(moved.items()) if accepted})
    return quantity


def test_validate_admissions(spark, rows, requests):
    facts = ({r["patient_id"]: r["emergency_level"] for r in rows["patient"]},
             {r["doctor_id"]: (r["specialization"], r["availability_status"], r["fatigued_until"]) for r in rows["doctor"]},
             {r["bed_id"]: (r["bed_type"], r["status"]) for r in rows["bed"]}, rows["admission"])
    expected = {}
    for r in requests:
        if r["kind"] == "admit":
            expected |= admit_model([r], *facts, fatigue=False)
    found = jobs.validate_admissions(spark, sf_dir(FOLDER)).collect()
    assert {r.seq: r.reason for r in found} == expected and all(r.passed == (r.reason is None) for r in found)


def test_allocate_admissions(spark, rows):
    active = [a for a in rows["admission"] if norm(a["status"]) == "active"]
    held = {k: {a[k] for a in active} for k in ("patient_id", "bed_id")}
    doctors = sorted((d["doctor_id"], norm(d["specialization"])) for d in rows["doctor"] if norm(d["availability_status"]) == "available"
                     and d["specialization"])
    beds = sorted((b["bed_id"], norm(b["bed_type"])) for b in rows["bed"] if norm(b["status"]) == "available"
                  and b["bed_id"] not in held["bed_id"])
    expected = []
    for level in ("critical", "high", "medium", "low"):
        patients = sorted(p["patient_id"] for p in rows["patient"] if norm(p["emergency_level"]) == level
                          and p["patient_id"] not in held["patient_id"])
        served = list(zip(patients, [d for d in doctors if d[1] in SPEC[level]], [b for b in beds if b[1] in BEDS[level]]))
        doctors = [d for d in doctors if d not in {x[1] for x in served}]
        beds = [b for b in beds if b not in {x[2] for x in served}]
        expected += [(p, d[0], b[0]) for p, d, b in served]
    assert expected and sorted(map(tuple, jobs.allocate_admissions(spark, sf_dir(FOLDER)).collect())) == sorted(expected)


def test_purge_records(spark, t, rows):
    keys = {name: [r[f"{name}_id"] for r in rows[name]][::step] + [-5] for name, step in (("admission", 2), ("bed", 3), ("patient", 5))}
    tables, out = changes.purge_records(t, *(spark.createDataFrame([(k,) for k in x + x[:2]], "id long") for x in keys.values()))
    left = [a for a in rows["admission"] if a["admission_id"] not in keys["admission"]]
    expected = {}
    for name, wanted in keys.items():
        referenced = set() if name == "admission" else {a[f"{name}_id"] for a in left}
        there = {r[f"{name}_id"] for r in rows[name]}
        for k in wanted:
            expected[name, k] = "missing" if k not in there else "still_referenced" if k in referenced else None
        gone = {k for k in wanted if expected[name, k] is None}
        assert {r[0] for r in tables[name].select(f"{name}_id").collect()} == there - gone
    assert {(r.table_name, r.key): r.reason for r in out.collect()} == expected


def test_stock_positions_and_readiness(spark, rows, moved):
    after, counts = final_quantities(rows, moved), Counter((x[0], x[1]) for x in moved.values())
    found = jobs.stock_positions(spark, sf_dir(FOLDER)).collect()
    assert {tuple(r) for r in found} == {
        (i := r["inventory_id"], r["quantity"], after[i], counts[i, True], counts[i, False], after[i] < r["threshold_level"])
        for r in rows["inventory"]}
    low = Counter(r["hospital_id"] for r in rows["inventory"] if after[r["inventory_id"]] <= r["threshold_level"])
    stored = {r.hospital_id: r.asDict() for r in jobs.emergency_readiness(spark, sf_dir(FOLDER)).collect()}
    ready = {r.hospital_id: r.asDict() for r in jobs.readiness_after_movements(spark, sf_dir(FOLDER)).collect()}
    assert ready == {h: r | {"low_stock_count": low[h]} for h, r in stored.items()}


def test_alert_inbox(spark, t, rows, moved):
    names = {r["resource_id"]: r["resource_name"] for r in rows["resource_catalog"]}
    items = {r["inventory_id"]: (r["threshold_level"], names.get(r["resource_id"])) for r in rows["inventory"]}
    times = {r.seq: r.ts for r in t.stock_movement.collect()}
    expected = [("stored", n["notification_id"], n["message"], n["type"], n["created_at"])
                for n in rows["notification"] if n["is_read"] is False]
    for seq, (item, accepted, _, new, old) in moved.items():
        if accepted and new <= items[item][0] < old and items[item][1] is not None:
            message = f'Low Stock Alert: "{items[item][1]}" is at {new} (Threshold: {items[item][0]})'
            expected.append(("alert", seq, message, "Critical", times[seq]))
    expected.sort(key=lambda r: (r[4] or datetime.datetime.min, r[1]), reverse=True)
    assert [tuple(r) for r in jobs.alert_inbox(spark, sf_dir(FOLDER)).collect()] == expected


def test_command_outcome_summary(spark, rows, requests):
    """Each kind of request runs alone on the stored tables."""
    services = defaultdict(lambda: Service(rows, expires=False))
    expected = Counter()
    for r in sorted(requests, key=lambda r: r["seq"]):
        reason = services[r["kind"]].apply(r)
        expected[r["kind"], reason is None, reason] += 1
    assert {tuple(r)[:3]: r.requests for r in jobs.command_outcome_summary(spark, sf_dir(FOLDER)).collect()} == expected


def test_fatigue_summary(spark, rows):
    critical = {r["patient_id"] for r in rows["patient"] if norm(r["emergency_level"]) == "critical"}
    expected = {r["doctor_id"]: [0, 0, 0] for r in rows["doctor"]}
    for doctor, start, until, blocked in fatigue_model(rows["admission"], critical):
        if doctor in expected:
            for i, more in enumerate((1, blocked, (until - start) // datetime.timedelta(hours=1))):
                expected[doctor][i] += more
    found = jobs.fatigue_summary(spark, sf_dir(FOLDER)).collect()
    assert {r.doctor_id: [r.episodes, r.blocked, r.rest_hours] for r in found} == expected


def test_discharges_leave_the_models_tables(t, rows, requests):
    service = Service(rows, expires=False)
    reasons = {r["seq"]: service.apply(r) for r in sorted(requests, key=lambda r: r["seq"]) if r["kind"] == "discharge"}
    commands = commands_of(classify(t.api_request.dropDuplicates(["seq"])), "discharge")
    tables, out = admissions.discharge_patients(t, commands)
    assert {r.seq: r.reason for r in out.collect()} == reasons and None in reasons.values()
    for name, table in tables.items():
        assert {r[0]: r.asDict() for r in table.select(f"{name}_id", *t[name].drop(f"{name}_id").columns).collect()} == service.rows[name]
