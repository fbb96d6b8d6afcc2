"""Both feeds applied together against the one-at-a-time service model."""

import datetime
import json
import random

from tests.conftest import sf_dir
from tests.forward_model import Service
from wardflow.operators.roll_forward import roll_forward
from wardflow.session import cut
from wardflow.sources.requests import classify
from wardflow.sources.schemas import ALL_TABLES
from wardflow.sources.tables import Tables, load_tables

CHANGED = ["patient", "admission", "bed", "doctor", "resource_catalog", "inventory", "notification"]
T0 = datetime.datetime(2026, 1, 1)


def check(t, passes=None):
    """All outcomes and all resulting tables equal the model's."""
    classified = cut(classify(t.api_request.dropDuplicates(["seq"])))
    tables, out = roll_forward(t, classified, passes)
    service = Service({name: [r.asDict() for r in t[name].collect()] for name in [*CHANGED, "hospital", "ward"]})
    feed = [r.asDict() for r in classified.collect()]
    feed += [r.asDict() | {"kind": "stock_movement"} for r in t.stock_movement.dropDuplicates(["seq"]).collect()]
    expected = {r["seq"]: (r["kind"], service.apply(r)) for r in sorted(feed, key=lambda r: r["seq"])}
    rows = out.collect()
    assert len(rows) == len(expected) and all(r.accepted == (r.reason is None) for r in rows)
    different = {r.seq: ((r.kind, r.reason), expected[r.seq]) for r in rows if (r.kind, r.reason) != expected[r.seq]}
    assert not different
    for name in CHANGED:
        key = ALL_TABLES[name].fieldNames()[0]
        found = {r[key]: r.asDict() for r in tables[name].collect()}
        assert found == service.rows[name], name
    return expected


def made_up(spark, seed, size):
    """Few keys and many requests on them; clocks that run late; all of it made up for the test."""
    rng = random.Random(seed)
    pick = lambda *values: rng.choice(values)
    requests, movements = [], []
    for seq in range(1, size + 1):
        ts = T0 + datetime.timedelta(minutes=25 * seq) - datetime.timedelta(hours=pick(0, 0, 0, 0, 1, 9, 30))
        if rng.random() < 0.25:
            movements.append((seq, ts, pick(1, 1, 2, 3, 4, 5, None), pick("use", "use", "add", "Use"), rng.randint(-2, 40),
                              pick("doctor", "doctor", "admin", None), None))
            continue
        day = (ts + datetime.timedelta(days=pick(0, 1, -2))).strftime("%Y-%m-%d")
        method, path, body = pick(
            ("POST", "/api/patients", {"patient_id": rng.randrange(30), "name": "Made Up", "age": pick(5, 50, 500),
                                       "gender": pick("other", "x"), "emergency_level": pick("Critical", "critical ", "Low")}),
            *[("POST", "/api/admissions", {"admission_id": rng.randrange(90), "patient_id": rng.randrange(30),
                                           "doctor_id": pick(1, 1, 1, 2, 3, 9), "bed_id": rng.randrange(24),
                                           "admission_date": day})] * 6,
            *[("PUT", f"/api/admissions/{rng.randrange(90)}/discharge", {"discharge_date": pick(day, day, "soon")})] * 4,
            ("PUT", f"/api/doctors/{pick(1, 2, 3, 9)}/status", {"availability_status": pick("available", "Fatigued", "?")}),
            ("PUT", f"/api/beds/{rng.randrange(24)}/status", {"status": pick("Available", "available", "Maintenance", "?")}),
            ("POST", "/api/beds", {"bed_id": rng.randrange(24), "ward_id": pick(7, 7, 8), "bed_type": pick("icu", "ICU", "?")}),
            ("DELETE", f"/api/beds/{rng.randrange(24)}", None),
            ("POST", "/api/inventory", {"resource_name": pick("Gauze", "gaúze", "Mask", "Tape"), "hospital_id": pick(1, 2, 3),
                                        "quantity": pick(50, -1), "threshold_level": 10}),
            ("POST", f"/api/notifications/{rng.randrange(8)}/read", None),
            ("GET", "/api/beds", None))
        body = None if body is None else json.dumps(body)[: pick(None, None, None, None, None, None, None, 9)]
        requests.append((seq, ts, method, path, None, body))
    rows = {
        "hospital": [(1, "A", None, None), (2, "B", None, None)], "ward": [(7, "ICU", 9, 1)],
        "bed": [(i, pick("ICU", "General"), pick("Available", "Occupied", " available"), 7) for i in range(12)],
        "doctor": [(1, "A", "ICU", "Available", None), (2, "B", "ICU", "Fatigued", T0 + datetime.timedelta(hours=30)),
                   (3, "C", "general", "On Leave", T0 + datetime.timedelta(hours=9))],
        "patient": [(i, "Made Up", 50, "Other", pick("Critical", "Low", None)) for i in range(15)],
        "admission": [(80 + i, T0 - datetime.timedelta(hours=i), None, pick("Active", "active", "Transferred"), i * 4, 1 + i % 4, i * 5)
                      for i in range(6)],
        "resource_catalog": [(4, "Gauze"), (6, "GAUZE")], "inventory": [(1, 60, 20, 1, 4), (2, 15, 10, 2, 99)],
        "notification": [(1, "note", "Info", False, None)], "api_request": requests + requests[:9],
        "stock_movement": movements + movements[:9],
    }
    return Tables(spark, None, {name: spark.createDataFrame(r, ALL_TABLES[name]) for name, r in rows.items()})


def test_random_feeds_equal_the_model(spark):
    passes = []
    expected = check(made_up(spark, 1, 400), passes)
    assert len({reason for _, reason in expected.values()}) > 25
    assert passes[-1] < passes[0] / 4


def test_snapshot_equals_the_model(spark):
    check(load_tables(spark, sf_dir("sf0.001")))


def test_empty_feeds_change_nothing(spark):
    t = made_up(spark, 1, 50)
    t = t.replace(api_request=t.api_request.limit(0), stock_movement=t.stock_movement.limit(0))
    assert check(t) == {}


def test_stays_that_follow_each_other_in_one_bed_take_few_passes(spark):
    t, requests = made_up(spark, 1, 0), []
    for i in range(12):  # made up for the test: each stay can only begin when the one before has ended
        at, body = T0 + datetime.timedelta(days=i), {"patient_id": i, "doctor_id": 1, "bed_id": 100, "admission_date": "2026-01-01"}
        requests += [(4 * i + j, at, "POST", "/api/admissions", None, json.dumps(body | {"admission_id": 500 + 2 * i + j})) for j in (0, 1)]
        requests.append((4 * i + 2, at, "PUT", f"/api/admissions/{500 + 2 * i}/discharge", None, json.dumps({"discharge_date": "2026-02-01"})))
    rows = {"bed": [(100, "ICU", "Available", 7)], "patient": [(i, "Made Up", 50, "Other", "Critical") for i in range(12)],
            "doctor": [(1, "A", "ICU", "Available", None)], "admission": [], "api_request": requests, "stock_movement": []}
    passes = []
    expected = check(t.replace(**{name: spark.createDataFrame(r, ALL_TABLES[name]) for name, r in rows.items()}), passes)
    assert sum(reason is None for _, reason in expected.values()) == 24
    assert len(passes) <= 4
