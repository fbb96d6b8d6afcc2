"""Admission requests that compete for beds, patients and doctors, against the one-at-a-time models."""

import datetime
import random

import pytest

from tests.models import admit_model, census_model
from wardflow.operators import admissions as A
from wardflow.sources.schemas import ADMISSION, BED, DOCTOR, PATIENT
from wardflow.sources.tables import Tables

T0 = datetime.datetime(2026, 1, 1)
ADMIT = ("seq long, ts timestamp_ntz, target_id long, valid boolean, admission_id long, patient_id long, "
         "doctor_id long, bed_id long")
DISCHARGE = "seq long, ts timestamp_ntz, target_id long, valid boolean, discharge_date string"


def hours(n):
    return datetime.timedelta(hours=n)


def made_up_tables(spark, patients, beds, doctors, admissions=()):
    return Tables(spark, None, {
        "patient": spark.createDataFrame([(p, "Made Up", 50, "Other", "Critical") for p in patients], PATIENT),
        "bed": spark.createDataFrame([(b, "ICU", "Available", 101) for b in beds], BED),
        "doctor": spark.createDataFrame(doctors, DOCTOR),
        "admission": spark.createDataFrame(list(admissions), ADMISSION),
    })


def model_inputs(t):
    return ({r.patient_id: r.emergency_level for r in t.patient.collect()},
            {r.doctor_id: (r.specialization, r.availability_status, r.fatigued_until) for r in t.doctor.collect()},
            {r.bed_id: (r.bed_type, r.status) for r in t.bed.collect()},
            [r.asDict() for r in t.admission.collect()])


def test_busy_doctor_settles_in_few_passes(spark):
    t = made_up_tables(spark, range(200), range(200), [(202, "Dr. Made Up", "ICU", "Available", None)])
    rows = [(i + 1, T0 + datetime.timedelta(minutes=5 * i), None, True, i, i, 202, i) for i in range(200)]
    requests = A.admit_requests(spark.createDataFrame(rows, ADMIT))
    stats = {}
    out, events = A.run_requests(t, requests, "admit", stats)
    want = admit_model([r.asDict() for r in requests.collect()], *model_inputs(t))
    assert {r.seq: r.reason for r in out.collect()} == want
    assert stats["passes"] <= 10
    tables = A.apply_events(t, events, requests, "admit")
    accepted = {seq - 1 for seq, reason in want.items() if reason is None}
    assert {(r.admission_id, r.patient_id, r.bed_id, r.admission_date, r.status) for r in tables["admission"].collect()} == {
        (i, i, i, T0 + datetime.timedelta(minutes=5 * i), "Active") for i in accepted}
    assert {r.bed_id for r in tables["bed"].collect() if r.status == "Occupied"} == accepted


@pytest.mark.parametrize("seed", [1, 2])
def test_random_census_equals_model(spark, seed):
    """Few beds, patients and doctors, stored rests, and clocks that are up to a day late."""
    rng = random.Random(seed)
    doctors = [(1, "A", "ICU", "Available", None), (2, "B", "ICU", "Fatigued", T0 + hours(30)),
               (3, "C", "ICU", "Fatigued", None)]
    stored = [(900 + i, T0 - hours(i), None, "Active", i, 1 + i % 3, i) for i in range(3)]
    t = made_up_tables(spark, range(40), range(40), doctors, stored)
    admits, discharges = [], []
    for seq in range(1, 260):
        ts = T0 + datetime.timedelta(minutes=20 * seq) - hours(rng.choice([0, 0, 0, 0, 1, 9, 24]))
        if rng.random() < 0.6:
            admits.append((seq, ts, None, rng.random() < 0.95, rng.randint(1, 150), rng.randrange(42),
                           rng.choice([1, 1, 1, 2, 3, 4]), rng.randrange(42)))
        else:
            date = (ts + hours(rng.choice([0, 24, -48]))).strftime("%Y-%m-%d")
            discharges.append((seq, ts, rng.choice([*range(1, 150), 900, 901, 902]), True, date))
    admits, discharges = spark.createDataFrame(admits, ADMIT), spark.createDataFrame(discharges, DISCHARGE)
    requests = [r.asDict() for r in A.census_requests(admits, discharges).collect()]
    reasons, beds, states = census_model(requests, *model_inputs(t))
    tables, out = A.replay_census(t, admits, discharges)
    assert {r.seq: r.reason for r in out.collect()} == reasons
    assert {r.bed_id: r.status for r in tables["bed"].collect()} == beds
    assert {r.doctor_id: (r.availability_status, r.fatigued_until) for r in tables["doctor"].collect()} == states
