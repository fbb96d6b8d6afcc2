"""Bulk changes against one-at-a-time Python models over the logged requests, and
the request classifier on made-up rows."""

import datetime

import pytest

from tests.conftest import sf_dir
from tests.models import norm
from wardflow.operators import admissions as A
from wardflow.operators import changes as C
from wardflow.sources import requests as Q
from wardflow.sources.schemas import API_REQUEST
from wardflow.sources.tables import load_tables

FOLDERS = ["sf0.01", "odd"]


def _setup(spark, folder, kind):
    t = load_tables(spark, sf_dir(folder))
    classified = Q.classify(t.api_request.dropDuplicates(["seq"])).cache()
    cmds = Q.commands_of(classified, kind)
    return t, cmds, sorted((r.asDict() for r in cmds.collect()), key=lambda r: r["seq"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_register_patients(spark, folder):
    t, cmds, rows = _setup(spark, folder, "register_patient")
    ids = {r.patient_id for r in t.patient.collect()}
    want = {}
    for r in rows:
        if not r["valid"]:
            reason = "malformed"
        elif r["patient_id"] in ids:
            reason = "duplicate_id"
        elif not (0 <= r["age"] <= 120):
            reason = "bad_age"
        elif norm(r["gender"]) not in ("male", "female", "other"):
            reason = "bad_gender"
        else:
            reason = None
            ids.add(r["patient_id"])
        want[r["seq"]] = reason
    assert {r.seq: r.reason for r in C.register_patients(t, cmds)[1].collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_add_and_remove_beds(spark, folder):
    t, cmds, rows = _setup(spark, folder, "add_bed")
    beds = {r.bed_id for r in t.bed.collect()}
    wards = {r.ward_id for r in t.ward.collect()}
    want = {}
    for r in rows:
        if not r["valid"]:
            reason = "malformed"
        elif norm(r["bed_type"]) not in ("general", "icu", "private", "semi-private"):
            reason = "bad_bed_type"
        elif r["bed_id"] in beds:
            reason = "duplicate_id"
        elif r["ward_id"] not in wards:
            reason = "ward_missing"
        else:
            reason = None
            beds.add(r["bed_id"])
        want[r["seq"]] = reason
    assert {r.seq: r.reason for r in C.add_beds(t, cmds)[1].collect()} == want

    t, cmds, rows = _setup(spark, folder, "remove_bed")
    status = {r.bed_id: r.status for r in t.bed.collect()}
    referenced = {r.bed_id for r in t.admission.collect()}
    want = {}
    for r in rows:
        b = r["target_id"]
        if not r["valid"]:
            reason = "malformed"
        elif b not in status:
            reason = "bed_missing"
        elif norm(status[b]) == "occupied":
            reason = "bed_occupied"
        elif b in referenced:
            reason = "bed_referenced"
        else:
            reason = None
            del status[b]
        want[r["seq"]] = reason
    assert {r.seq: r.reason for r in C.remove_beds(t, cmds)[1].collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_set_doctor_status(spark, folder):
    t, cmds, rows = _setup(spark, folder, "doctor_status")
    state = {r.doctor_id: (r.availability_status, r.fatigued_until) for r in t.doctor.collect()}
    domain = {"available": "Available", "busy": "Busy", "on leave": "On Leave", "fatigued": "Fatigued"}
    want = {}
    for r in rows:
        d, target = r["target_id"], norm(r["availability_status"])
        if not r["valid"]:
            reason = "malformed"
        elif target not in domain:
            reason = "bad_status"
        elif d not in state:
            reason = "doctor_missing"
        elif (norm(state[d][0]) == "fatigued" and (state[d][1] is None or state[d][1] > r["ts"])
              and target != "fatigued"):
            reason = "doctor_fatigued"
        else:
            reason = None
            until = r["ts"] + datetime.timedelta(hours=8) if target == "fatigued" else None
            state[d] = (domain[target], until)
        want[r["seq"]] = reason
    tables, out = C.set_doctor_status(t, cmds)
    assert {r.seq: r.reason for r in out.collect()} == want
    final = {r.doctor_id: (r.availability_status, r.fatigued_until) for r in tables["doctor"].collect()}
    assert final == state


@pytest.mark.parametrize("folder", FOLDERS)
def test_discharge_patients(spark, folder):
    t, cmds, rows = _setup(spark, folder, "discharge")
    adm = {r.admission_id: r.asDict() for r in t.admission.collect()}
    want = {}
    for r in rows:
        a = r["target_id"]
        text = r["discharge_date"]
        try:
            day = datetime.date.fromisoformat(text) if text and len(text) == 10 else None
        except ValueError:
            day = None
        if not r["valid"] or day is None:
            reason = "malformed"
        elif a not in adm:
            reason = "admission_missing"
        elif norm(adm[a]["status"]) == "discharged":
            reason = "already_discharged"
        elif day < adm[a]["admission_date"].date():
            reason = "date_before_admission"
        else:
            reason = None
            adm[a]["status"] = "Discharged"
        want[r["seq"]] = reason
    assert {r.seq: r.reason for r in A.discharge_patients(t, cmds)[1].collect()} == want


def test_some_kinds_are_classified_as_among_all(spark):
    log = load_tables(spark, sf_dir("sf0.001")).api_request.dropDuplicates(["seq"])
    want = Q.classify(log).filter("kind IN ('admit', 'discharge')")
    some = Q.classify(log, ("admit", "discharge")).filter("kind != 'unknown'")
    assert some.schema == want.schema
    assert sorted(some.collect(), key=lambda r: r.seq) == sorted(want.collect(), key=lambda r: r.seq) != []


def test_classify_made_up_requests(spark):
    ts = datetime.datetime(2026, 1, 1)
    # Made-up request bodies, including truncated JSON and numbers sent as text.
    rows = [
        (1, ts, "POST", "/api/patients", "u", '{"patient_id": "12", "name": "A", "age": 3, "gender": "x",'
                                              ' "emergency_level": "Low"}'),
        (2, ts, "POST", "/api/patients", "u", '{"patient_id": 12, "name": 5, "age": 3, "gender": "x",'
                                              ' "emergency_level": "Low"}'),
        (3, ts, "POST", "/api/admissions", "u", '{"admission_id": 1, "patient_'),
        (4, ts, "PUT", "/api/beds/17/status", "u", '{"status": "Available", "extra": 1}'),
        (5, ts, "DELETE", "/api/beds/17", "u", ""),
        (6, ts, "GET", "/api/beds", "u", None),
        (7, ts, "PUT", "/api/admissions/9/discharge", "u", '{"discharge_date": null}'),
        (7, ts, "PUT", "/api/admissions/9/discharge", "u", '{"discharge_date": null}'),
        # Numbers too large for their column, and text around the object.
        (8, ts, "POST", "/api/beds", "u", '{"bed_id": "12345678901234567890123", "ward_id": 1, "bed_type": "ICU"}'),
        (9, ts, "POST", "/api/inventory", "u", '{"resource_name": "A", "hospital_id": 1, "quantity": 3000000000, "threshold_level": 1}'),
        (10, ts, "PUT", "/api/beds/17/status", "u", '{"status": "Available"} trailing'),
        (11, ts, "PUT", "/api/beds/17/status", "u", '{"status": "Available"}} trailing'),
        (12, ts, "PUT", "/api/beds/17/status", "u", '{"status": "Available"}] trailing'),
        (13, ts, "PUT", "/api/beds/17/status", "u", ' {"status": "Available"}\n '),
    ]
    df = spark.createDataFrame(rows, API_REQUEST)
    got = {r.seq: (r.kind, r.target_id, r.valid) for r in Q.read_commands(df).collect()}
    assert got == {
        1: ("register_patient", None, True),
        2: ("register_patient", None, False),
        3: ("admit", None, False),
        4: ("bed_status", 17, True),
        5: ("remove_bed", 17, True),
        6: ("unknown", None, False),
        7: ("discharge", 9, False),
        8: ("add_bed", None, False),
        9: ("register_inventory", None, False),
        10: ("bed_status", 17, False),
        11: ("bed_status", 17, False),
        12: ("bed_status", 17, False),
        13: ("bed_status", 17, True),
    }


def test_register_inventory_scenario(spark):
    from wardflow.sources.schemas import HOSPITAL, INVENTORY, RESOURCE_CATALOG
    from wardflow.sources.tables import Tables

    # Made-up catalog and requests.
    res = spark.createDataFrame([(401, "Café Gauze"), (402, "Saline Bag")], RESOURCE_CATALOG)
    hosp = spark.createDataFrame([(1, "General", None, None), (2, "North", None, None)], HOSPITAL)
    inv = spark.createDataFrame([(501, 10, 5, 1, 402)], INVENTORY)
    t = Tables(spark, None, {"resource_catalog": res, "hospital": hosp, "inventory": inv})
    ts = datetime.datetime(2026, 1, 1)
    cmds = spark.createDataFrame([
        (1, ts, None, True, "CAFE gauze", 1, 5, 2),     # found 401
        (2, ts, None, True, "Cafe  Gauze", 1, 5, 2),    # spaces count: new resource 403
        (3, ts, None, True, "cafe  gauze", 2, 5, 2),    # finds 403 created just before
        (4, ts, None, True, "saline bag", 1, 5, 2),     # stored row 501 tracks it
        (5, ts, None, True, "Swab", 9, 5, 2),           # hospital missing; resource 404 still created
        (6, ts, None, True, "Café Gauze", 1, 5, 2),     # registered by seq 1
        (7, ts, None, True, "Swab", 2, -1, 2),          # negative quantity
        (8, ts, None, False, None, None, None, None),   # malformed
    ], "seq long, ts timestamp_ntz, target_id long, valid boolean, resource_name string, hospital_id long, "
       "quantity int, threshold_level int")
    tables, out = C.register_inventory(t, cmds)
    got = {r.seq: (r.accepted, r.reason, r.resource_id, r.inventory_id) for r in out.collect()}
    assert got == {
        1: (True, None, 401, 502),
        2: (True, None, 403, 503),
        3: (True, None, 403, 504),
        4: (False, "already_tracked", 402, None),
        5: (False, "hospital_missing", 404, None),
        6: (False, "already_tracked", 401, None),
        7: (False, "bad_amount", 404, None),
        8: (False, "malformed", None, None),
    }
    names = {r.resource_id: r.resource_name for r in tables["resource_catalog"].collect()}
    assert names == {401: "Café Gauze", 402: "Saline Bag", 403: "Cafe  Gauze", 404: "Swab"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_set_bed_status(spark, folder):
    t, cmds, rows = _setup(spark, folder, "bed_status")
    known = {norm(s): s for s in ("Available", "Occupied", "Maintenance")}
    beds, want = {r.bed_id: r.status for r in t.bed.collect()}, {}
    for r in rows:
        if not r["valid"]:
            want[r["seq"]] = "malformed"
        elif norm(r["status"]) not in known:
            want[r["seq"]] = "bad_status"
        elif r["target_id"] not in beds:
            want[r["seq"]] = "bed_missing"
        else:
            want[r["seq"]] = None
            beds[r["target_id"]] = known[norm(r["status"])]
    tables, out = C.set_bed_status(t, cmds)
    assert {r.seq: r.reason for r in out.collect()} == want
    assert {r.bed_id: r.status for r in tables["bed"].collect()} == beds


@pytest.mark.parametrize("folder", FOLDERS)
def test_mark_notifications_read(spark, folder):
    t, cmds, rows = _setup(spark, folder, "mark_read")
    read = {r["target_id"] for r in rows if r["valid"]}
    want = sorted((r.notification_id, True if r.notification_id in read else r.is_read) for r in t.notification.collect())
    assert sorted(map(tuple, C.mark_notifications_read(t, cmds)[1].collect()), key=lambda r: r[0]) == want
