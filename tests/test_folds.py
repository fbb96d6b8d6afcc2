"""Ordered operators against one-at-a-time Python models, on the test tables and
on small made-up scenarios."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.models import admit_model, fatigue_model, stock_model
from wardflow.operators import admissions as A
from wardflow.operators import fatigue as FT
from wardflow.operators import reactions as X
from wardflow.operators import stock as S
from wardflow.sources import requests as Q
from wardflow.sources.schemas import ADMISSION, INVENTORY, PATIENT, RESOURCE_CATALOG, STOCK_MOVEMENT
from wardflow.sources.tables import Tables, load_tables

T0 = datetime.datetime(2026, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stock_fold_matches_model(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    movements = [r.asDict() for r in t.stock_movement.collect()]
    inventory = {r.inventory_id: (r.quantity, r.threshold_level) for r in t.inventory.collect()}
    want = stock_model(movements, inventory)
    got = {r.seq: (r.inventory_id, r.accepted, r.reason, r.new_quantity)
           for r in S.apply_stock_movements(t)[1].collect()}
    assert got == {k: v[:4] for k, v in want.items()}


def _stock_tables(spark, quantity, threshold, moves):
    inv = spark.createDataFrame([(501, quantity, threshold, 1, 401)], INVENTORY)
    res = spark.createDataFrame([(401, "Saline Bag")], RESOURCE_CATALOG)
    mv = spark.createDataFrame(
        [(i + 1, T0 + datetime.timedelta(minutes=i), 501, a, n, r, None) for i, (a, n, r) in enumerate(moves)],
        STOCK_MOVEMENT)
    return Tables(spark, None, {"inventory": inv, "resource_catalog": res, "stock_movement": mv})


@pytest.mark.parametrize("use, quantity", [(0.5, 20), (0.1, 5000), (0.9, 100_000), (0.3, 2**31 - 2000)])
def test_busy_item_spread_over_tasks(spark, use, quantity):
    rng = random.Random(quantity)
    moves = [("use", rng.randint(-3, 60), "doctor") if rng.random() < use else ("add", rng.randint(-20, 60), "admin")
             for _ in range(3000)]
    t = _stock_tables(spark, quantity, 10, moves)
    want = stock_model([r.asDict() for r in t.stock_movement.collect()], {501: (quantity, 10)}, most=2**31 - 1)
    got = {r.seq: (r.inventory_id, r.accepted, r.reason, r.new_quantity, r.old_quantity)
           for r in S.movement_outcomes(t).collect()}
    assert got == want


def test_refused_use_does_not_count(spark):
    t = _stock_tables(spark, 50, 10, [("use", 40, "doctor"), ("use", 40, "doctor"), ("use", 10, "doctor")])
    rows = sorted(S.apply_stock_movements(t)[1].collect())
    assert [(r.accepted, r.reason, r.new_quantity) for r in rows] == [
        (True, None, 10), (False, "insufficient_stock", None), (True, None, 0)]


def test_stock_race_alerts_once(spark):
    t = _stock_tables(spark, 50, 10, [("use", 40, "doctor"), ("use", 40, "doctor")])
    alerts = S.low_stock_alerts(t).collect()
    assert [a.message for a in alerts] == ['Low Stock Alert: "Saline Bag" is at 10 (Threshold: 10)']


def test_alert_rearms_above_threshold(spark):
    # quantities 50 -> 10 -> 5 -> 30 -> 9 with threshold 10
    t = _stock_tables(spark, 50, 10, [("use", 40, "doctor"), ("use", 5, "doctor"), ("add", 25, "admin"),
                                      ("use", 21, "doctor")])
    got = sorted((a.seq, a.message) for a in S.low_stock_alerts(t).collect())
    assert [m for _, m in got] == ['Low Stock Alert: "Saline Bag" is at 10 (Threshold: 10)',
                                   'Low Stock Alert: "Saline Bag" is at 9 (Threshold: 10)']


def test_role_and_action_rules(spark):
    t = _stock_tables(spark, 50, 10, [("use", 1, "admin"), ("add", 1, "Doctor"), ("USE", 1, "doctor"),
                                      ("use", 1, None), ("add", -60, "admin")])
    reasons = [r.reason for r in sorted(S.apply_stock_movements(t)[1].collect())]
    assert reasons == ["forbidden", "forbidden", "bad_action", "forbidden", "negative_result"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fatigue_episodes_match_model(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    crit = {r.patient_id for r in t.patient.filter(F.lower(F.trim("emergency_level")) == "critical").collect()}
    adm = [r.asDict() for r in t.admission.collect()]
    want = fatigue_model(adm, crit)
    got = sorted(tuple(r) for r in FT.fatigue_episodes(t).collect())
    assert got == want


def _fatigue_tables(spark, hours, extra_second=False):
    rows = []
    for i, h in enumerate(hours):
        when = T0 + datetime.timedelta(hours=h)
        if extra_second and i == len(hours) - 1:
            when += datetime.timedelta(seconds=1)
        rows.append((700 + i, when, None, "Active", 9901, 202, 8801))
    adm = spark.createDataFrame(rows, ADMISSION)
    pat = spark.createDataFrame([(9901, "Made-up Patient", 40, "Female", "Critical")], PATIENT)
    return Tables(spark, None, {"admission": adm, "patient": pat})


def test_fatigue_edge_inclusive_window(spark):
    t = _fatigue_tables(spark, [0, 3, 6, 9, 12])
    hits = X.detect_fatigue(t).collect()
    assert [(h.critical_count, h.fatigued_until) for h in hits] == [(5, T0 + datetime.timedelta(hours=20))]
    assert X.detect_fatigue(_fatigue_tables(spark, [0, 3, 6, 9, 12], extra_second=True)).count() == 0


def test_detect_fatigue_matches_window_count(spark):
    t = load_tables(spark, sf_dir("sf0.01"))
    crit = {r.patient_id for r in t.patient.filter(F.lower(F.trim("emergency_level")) == "critical").collect()}
    rows = [r for r in t.admission.collect() if r.patient_id in crit]
    want = set()
    for r in rows:
        n = sum(1 for o in rows if o.doctor_id == r.doctor_id
                and r.admission_date - datetime.timedelta(hours=12) <= o.admission_date <= r.admission_date)
        if n >= 5:
            want.add((r.admission_id, n))
    got = {(r.admission_id, r.critical_count) for r in X.detect_fatigue(t).collect()}
    assert got == want


def _admit_inputs(t, classified):
    cmds = Q.commands_of(classified, "admit")
    reqs = [r.asDict() for r in cmds.collect()]
    patients = {r.patient_id: r.emergency_level for r in t.patient.collect()}
    doctors = {r.doctor_id: (r.specialization, r.availability_status, r.fatigued_until) for r in t.doctor.collect()}
    beds = {r.bed_id: (r.bed_type, r.status) for r in t.bed.collect()}
    admissions = [r.asDict() for r in t.admission.collect()]
    return cmds, reqs, patients, doctors, beds, admissions


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_admissions_match_model(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    classified = Q.classify(t.api_request.dropDuplicates(["seq"])).cache()
    cmds, reqs, patients, doctors, beds, admissions = _admit_inputs(t, classified)
    got = {r.seq: r.reason for r in A.admit_patients(t, cmds)[1].collect()}
    assert got == admit_model(reqs, patients, doctors, beds, admissions, fatigue=True)
    got = {r.seq: r.reason for r in A.resolve_admission_conflicts(t, cmds).collect()}
    assert got == admit_model(reqs, patients, doctors, beds, admissions, fatigue=False)


def test_conflict_chain(spark):
    # Made-up scenario: two Critical patients, two ICU beds, one doctor.
    from wardflow.sources.schemas import BED, DOCTOR
    pat = spark.createDataFrame([(9901, "A", 50, "Male", "Critical"), (9902, "B", 60, "Female", "Critical")], PATIENT)
    doc = spark.createDataFrame([(202, "Dr. Made Up", "ICU", "Available", None)], DOCTOR)
    bed = spark.createDataFrame([(8801, "ICU", "Available", 101), (8802, "ICU", "Available", 101)], BED)
    adm = spark.createDataFrame([], ADMISSION)
    t = Tables(spark, None, {"patient": pat, "doctor": doc, "bed": bed, "admission": adm})
    cmds = spark.createDataFrame(
        [(1, T0, None, True, 1, 9901, 202, 8801), (2, T0, None, True, 2, 9901, 202, 8802),
         (3, T0, None, True, 3, 9902, 202, 8802), (4, T0, None, True, 4, 9902, 202, 8801)],
        "seq long, ts timestamp_ntz, target_id long, valid boolean, admission_id long, patient_id long, "
        "doctor_id long, bed_id long")
    got = sorted((r.seq, r.reason) for r in A.resolve_admission_conflicts(t, cmds).collect())
    assert got == [(1, None), (2, "patient_already_active"), (3, None), (4, "patient_already_active")]


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_census_replay_matches_model(spark, folder):
    from tests.models import census_model

    t = load_tables(spark, sf_dir(folder))
    classified = Q.classify(t.api_request.dropDuplicates(["seq"])).cache()
    adm_cmds = Q.commands_of(classified, "admit")
    dis_cmds = Q.commands_of(classified, "discharge")
    reqs = [r.asDict() for r in A.census_requests(adm_cmds, dis_cmds).collect()]
    patients = {r.patient_id: r.emergency_level for r in t.patient.collect()}
    doctors = {r.doctor_id: (r.specialization, r.availability_status, r.fatigued_until) for r in t.doctor.collect()}
    beds = {r.bed_id: (r.bed_type, r.status) for r in t.bed.collect()}
    admissions = [r.asDict() for r in t.admission.collect()]
    want, want_beds, want_docs = census_model(reqs, patients, doctors, beds, admissions)
    tables, out = A.replay_census(t, adm_cmds, dis_cmds)
    assert {r.seq: r.reason for r in out.collect()} == want
    assert {r.bed_id: r.status for r in tables["bed"].collect()} == want_beds
    assert {r.doctor_id: (r.availability_status, r.fatigued_until) for r in tables["doctor"].collect()} == want_docs


def test_block_walk_equals_single_steps():
    import numpy as np

    from wardflow.operators.stock import INT32_MAX, _fold_run

    rng = random.Random(7)
    for _ in range(200):
        n = rng.randint(1, 3000)
        uses = np.array([rng.random() < 0.7 for _ in range(n)])
        amounts = np.array([rng.choice([rng.randint(-5, 60), rng.randint(0, 10), 2**31 - 1]) for _ in range(n)],
                           dtype=np.int64)
        q0 = rng.randint(-20, 200)
        acc, why = np.zeros(n, bool), np.empty(n, object)
        held = np.zeros(n, np.int64)
        final = _fold_run(q0, uses, amounts, acc, why, held)
        q = q0
        for i in range(n):
            a = int(amounts[i])
            if uses[i] and q < a:
                want = "insufficient_stock"
            else:
                nq = q - a if uses[i] else q + a
                want = "negative_result" if nq < 0 else ("quantity_overflow" if nq > INT32_MAX else None)
            assert why[i] == want and acc[i] == (want is None)
            assert held[i] == q
            if want is None:
                q = nq
        assert final == q


def test_no_movements_or_admissions(spark):
    t = _stock_tables(spark, 50, 10, [("use", 1, "doctor")])
    t = t.replace(stock_movement=t.stock_movement.limit(0))
    tables, out = S.apply_stock_movements(t)
    assert out.isEmpty() and tables["inventory"].first().quantity == 50
    fatigue = _fatigue_tables(spark, [0])
    assert FT.fatigue_episodes(fatigue.replace(admission=fatigue["admission"].limit(0))).isEmpty()


def test_chained_stock_parts_are_not_shuffled_back(spark):
    item = "inventory_id long, quantity int, threshold_level int"
    feed = "seq long, ts timestamp_ntz, inventory_id long, action string, amount int, role string, username string"
    moves = spark.createDataFrame([(n, T0, 1, "add", 1, "admin", "a") for n in range(50)], feed)
    checked = S.movement_checks(moves, spark.createDataFrame([(1, 5, 3)], item))
    # Parts are chained by then; what is left is to shift their rows.
    folded = S.fold_movements(checked)
    assert "SortMergeJoin" not in folded._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.new_quantity for r in folded.collect()) == list(range(6, 56))
