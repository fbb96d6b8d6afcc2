"""Each report equals its reference SQL run by DuckDB over the same tables."""

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same, duck
from wardflow.operators import reports as R
from wardflow.sources.tables import load_tables

CASES = [
    ("dashboard", R.dashboard, R.DASHBOARD_SQL),
    ("doctor_dashboard", R.doctor_dashboard, R.DOCTOR_DASHBOARD_SQL),
    ("hospital_summary", R.hospital_summary, R.HOSPITAL_SUMMARY_SQL),
    ("ward_occupancy", R.ward_occupancy, R.WARD_OCCUPANCY_SQL),
    ("emergency_readiness", R.emergency_readiness, R.EMERGENCY_READINESS_SQL),
    ("patient_roster", R.patient_roster, R.PATIENT_ROSTER_SQL),
    ("doctor_patient_roster", R.doctor_patient_roster, R.DOCTOR_PATIENT_ROSTER_SQL),
    ("triage_queue", R.triage_queue, R.TRIAGE_QUEUE_SQL),
    ("patient_history", R.patient_history, R.PATIENT_HISTORY_SQL),
    ("doctor_workload", R.doctor_workload, R.DOCTOR_WORKLOAD_SQL),
    ("available_doctors", R.available_doctors, R.AVAILABLE_DOCTORS_SQL),
    ("bed_directory", R.bed_directory, R.BED_DIRECTORY_SQL),
    ("available_beds", R.available_beds, R.AVAILABLE_BEDS_SQL),
    ("admission_details", R.admission_details, R.ADMISSION_DETAILS_SQL),
    ("active_admissions", R.active_admissions, R.ACTIVE_ADMISSIONS_SQL),
    ("doctor_assignments", R.doctor_assignments, R.DOCTOR_ASSIGNMENTS_SQL),
    ("daily_stats", R.daily_stats, R.DAILY_STATS_SQL),
    ("daily_net_change", R.daily_net_change, R.DAILY_NET_CHANGE_SQL),
    ("inventory_status", R.inventory_status, R.INVENTORY_STATUS_SQL),
    ("stock_bands", R.stock_bands, R.STOCK_BANDS_SQL),
    ("resource_shortage", R.resource_shortage, R.RESOURCE_SHORTAGE_SQL),
    ("notification_feed", R.notification_feed, R.NOTIFICATION_FEED_SQL),
    ("recent_notifications", R.recent_notifications, R.RECENT_NOTIFICATIONS_SQL),
    ("next_ids", R.next_ids, R.NEXT_IDS_SQL),
    ("scope_by_role", R.scope_by_role, R.SCOPE_BY_ROLE_SQL),
    ("eligible_options", R.eligible_options, R.ELIGIBLE_OPTIONS_SQL),
    ("search_patients", R.search_patients, R.SEARCH_PATIENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, fn, sql):
    path = sf_dir(folder)
    t = load_tables(spark, path)
    assert_same(fn(t), duck(path), sql)
