"""Runnable jobs: one function per report, audit, change or rule, each taking a
SparkSession and the folder of a hospital snapshot.

Read-only jobs return their result DataFrame lazily.  Jobs that change tables or
produce files write them under the session's output folder
(`spark.wardflow.output.dir`), in a fresh sub-folder per run, and return a DataFrame
read back from what they wrote, so the caller sees exactly the persisted result.
Changed tables are written together as one committed snapshot version (see
`wardflow.sources.snapshot`).
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import admissions as adm
from wardflow.operators import audits, changes, fatigue, history, reactions, repairs, reports, stock
from wardflow.operators import roll_forward as forward
from wardflow.operators.change_feed import changes_between
from wardflow.session import cut, cut_packed, output_root, temporary_cuts
from wardflow.sources import requests as rq
from wardflow.sources import snapshot as snap
from wardflow.sources.tables import Tables, load_snapshot as _load_snapshot, load_tables


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the session's output folder."""
    return f"{output_root(spark).rstrip('/')}/{job}/run={uuid.uuid4().hex}"


def _tables(spark: SparkSession, root: str) -> Tables:
    return load_tables(spark, root)


def _classified(t: Tables) -> DataFrame:
    return rq.classify(t.api_request.dropDuplicates(["seq"]))


def _commands(t: Tables, kind: str) -> DataFrame:
    """The commands of one kind, written once so that a job reads the request log once."""
    return cut(rq.commands_of(_classified(t), kind))


def _stores_result(job):
    """For jobs that return what they wrote: their intermediate tables go when they end."""
    @functools.wraps(job)
    def run(spark, root):
        with temporary_cuts(spark):
            return job(spark, root)

    return run


def _persist(spark: SparkSession, job: str, tables: dict, result: DataFrame, name: str = "outcomes") -> DataFrame:
    """Write changed tables as one snapshot version and `result` beside it; return
    the result as read back."""
    out = output_dir(spark, job)
    result.write.mode("errorifexists").parquet(f"{out}/{name}")
    if tables:
        snap.write_snapshot(tables, f"{out}/snapshot")
    return spark.read.parquet(f"{out}/{name}")


# --------------------------------------------------------------------------- reports

def dashboard(spark, root):
    return reports.dashboard(_tables(spark, root))


def doctor_dashboard(spark, root):
    return reports.doctor_dashboard(_tables(spark, root))


def hospital_summary(spark, root):
    return reports.hospital_summary(_tables(spark, root))


def patient_roster(spark, root):
    return reports.patient_roster(_tables(spark, root))


def doctor_patient_roster(spark, root):
    return reports.doctor_patient_roster(_tables(spark, root))


def patient_history(spark, root):
    return reports.patient_history(_tables(spark, root))


def patient_history_nested(spark, root):
    return reports.patient_history_nested(_tables(spark, root))


def doctor_workload(spark, root):
    return reports.doctor_workload(_tables(spark, root))


def bed_directory(spark, root):
    return reports.bed_directory(_tables(spark, root))


def admission_details(spark, root):
    return reports.admission_details(_tables(spark, root))


def active_admissions(spark, root):
    return reports.active_admissions(_tables(spark, root))


def inventory_status(spark, root):
    return reports.inventory_status(_tables(spark, root))


def stock_bands(spark, root):
    return reports.stock_bands(_tables(spark, root))


def ward_occupancy(spark, root):
    return reports.ward_occupancy(_tables(spark, root))


def available_beds(spark, root):
    return reports.available_beds(_tables(spark, root))


def available_doctors(spark, root):
    return reports.available_doctors(_tables(spark, root))


def triage_queue(spark, root):
    return reports.triage_queue(_tables(spark, root))


def emergency_readiness(spark, root):
    return reports.emergency_readiness(_tables(spark, root))


def doctor_assignments(spark, root):
    return reports.doctor_assignments(_tables(spark, root))


def daily_stats(spark, root):
    return reports.daily_stats(_tables(spark, root))


def daily_net_change(spark, root):
    return reports.daily_net_change(_tables(spark, root))


def resource_shortage(spark, root):
    return reports.resource_shortage(_tables(spark, root))


def notification_feed(spark, root):
    return reports.notification_feed(_tables(spark, root))


def recent_notifications(spark, root):
    return reports.recent_notifications(_tables(spark, root))


def search_patients(spark, root):
    return reports.search_patients(_tables(spark, root))


def next_ids(spark, root):
    return reports.next_ids(_tables(spark, root))


def scope_by_role(spark, root):
    return reports.scope_by_role(_tables(spark, root))


def eligible_options(spark, root):
    return reports.eligible_options(_tables(spark, root))


def approx_patient_reach(spark, root):
    """Per doctor row, an estimate of distinct patients ever admitted (HyperLogLog sketches
    with 0.8% relative standard deviation, so nearly every estimate is within 5%).

    A sketch grows with the patients it has seen, so many doctors with few patients take little memory."""
    t = _tables(spark, root)
    est = t.admission.groupBy("doctor_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", 14)).cast("double").alias("patients_est"))
    return t.doctor.select("doctor_id").join(est, "doctor_id", "left").select(
        "doctor_id", F.coalesce("patients_est", F.lit(0.0)).alias("patients_est"))


def export_admission_records(spark, root):
    """Admission details as JSON records: written as JSON lines, returned as
    (admission_id, record)."""
    details = reports.admission_detail_rows(_tables(spark, root))
    out = output_dir(spark, "export_admission_records")
    snap.export_json(details, f"{out}/records")
    back = spark.read.schema(details.schema).json(f"{out}/records")
    return snap.json_records(back, "admission_id")


# --------------------------------------------------------------------------- audits

def check_primary_keys(spark, root):
    return audits.check_primary_keys(_tables(spark, root))


def check_foreign_keys(spark, root):
    return audits.check_foreign_keys(_tables(spark, root))


def check_row_constraints(spark, root):
    return audits.check_row_constraints(_tables(spark, root))


def check_domains(spark, root):
    return audits.check_domains(_tables(spark, root))


def check_exclusivity(spark, root):
    return audits.check_exclusivity(_tables(spark, root))


def check_assignments(spark, root):
    return audits.check_assignments(_tables(spark, root))


def check_status_drift(spark, root):
    return audits.check_status_drift(_tables(spark, root))


def integrity_report(spark, root):
    """All audits; each audit's detail rows go to a findings folder, and the summary
    is computed from the written findings."""
    details = audits.audit_details(_tables(spark, root))
    out = output_dir(spark, "integrity_report")
    for name, df in details.items():
        df.write.mode("errorifexists").parquet(f"{out}/findings/{name}")
    written = {name: spark.read.parquet(f"{out}/findings/{name}") for name in details}
    return audits.summarise_audits(written)


# --------------------------------------------------------------------------- request log and changes

def read_commands(spark, root):
    """Classify the request log; typed command tables and the quarantine are written."""
    t = _tables(spark, root)
    classified = _classified(t)
    out = output_dir(spark, "read_commands")
    classified.write.mode("errorifexists").parquet(f"{out}/classified")
    back = spark.read.parquet(f"{out}/classified")
    rq.write_command_tables(back, out)
    return back.select("seq", "ts", "kind", "target_id", "valid")


@_stores_result
def register_patients(spark, root):
    t = _tables(spark, root)
    tables, out = changes.register_patients(t, _commands(t, "register_patient"))
    return _persist(spark, "register_patients", tables, out)


@_stores_result
def add_beds(spark, root):
    t = _tables(spark, root)
    tables, out = changes.add_beds(t, _commands(t, "add_bed"))
    return _persist(spark, "add_beds", tables, out)


@_stores_result
def remove_beds(spark, root):
    t = _tables(spark, root)
    tables, out = changes.remove_beds(t, _commands(t, "remove_bed"))
    return _persist(spark, "remove_beds", tables, out)


@_stores_result
def set_bed_status(spark, root):
    t = _tables(spark, root)
    tables, out = changes.set_bed_status(t, _commands(t, "bed_status"))
    return _persist(spark, "set_bed_status", tables, out)


@_stores_result
def set_doctor_status(spark, root):
    t = _tables(spark, root)
    tables, out = changes.set_doctor_status(t, _commands(t, "doctor_status"))
    return _persist(spark, "set_doctor_status", tables, out)


@_stores_result
def register_inventory(spark, root):
    t = _tables(spark, root)
    tables, out = changes.register_inventory(t, _commands(t, "register_inventory"))
    return _persist(spark, "register_inventory", tables, out)


@_stores_result
def mark_notifications_read(spark, root):
    t = _tables(spark, root)
    tables, out = changes.mark_notifications_read(t, _commands(t, "mark_read"))
    return _persist(spark, "mark_notifications_read", tables, out)


@_stores_result
def provision_accounts(spark, root):
    t = _tables(spark, root)
    new = changes.provision_accounts(t)
    users = changes.append_accounts(t, new, "2026-01-01 00:00:00")
    return _persist(spark, "provision_accounts", {"users": users}, new, "accounts")


@_stores_result
def consolidate_hospitals(spark, root):
    t = _tables(spark, root)
    tables, rows = changes.consolidate_hospitals(t)
    return _persist(spark, "consolidate_hospitals", tables, rows, "rows")


@_stores_result
def reset_census(spark, root):
    t = _tables(spark, root)
    tables, rows = changes.reset_census(t)
    return _persist(spark, "reset_census", tables, rows, "rows")


def validate_admissions(spark, root):
    t = _tables(spark, root)
    return adm.validate_admissions(t, _commands(t, "admit"))


def resolve_admission_conflicts(spark, root):
    t = _tables(spark, root)
    return adm.resolve_admission_conflicts(t, _commands(t, "admit"))


@_stores_result
def admit_patients(spark, root):
    t = _tables(spark, root)
    tables, out = adm.admit_patients(t, _commands(t, "admit"))
    return _persist(spark, "admit_patients", tables, out)


@_stores_result
def discharge_patients(spark, root):
    t = _tables(spark, root)
    tables, out = adm.discharge_patients(t, _commands(t, "discharge"))
    return _persist(spark, "discharge_patients", tables, out)


def allocate_admissions(spark, root):
    from wardflow.operators.allocation import allocate_admissions as allocate

    return allocate(_tables(spark, root))


def command_outcome_summary(spark, root):
    """Accepted and refused requests per kind and reason across all write routes,
    each route's operator run alone on the stored tables."""
    t = _tables(spark, root)
    classified = cut(_classified(t).drop("method", "path", "username", "body"))
    parts = []
    for kind, fn in [
        ("register_patient", lambda c: changes.register_patients(t, c)[1]),
        ("admit", lambda c: adm.admit_patients(t, c)[1]),
        ("discharge", lambda c: adm.discharge_patients(t, c)[1]),
        ("doctor_status", lambda c: changes.set_doctor_status(t, c)[1]),
        ("add_bed", lambda c: changes.add_beds(t, c)[1]),
        ("remove_bed", lambda c: changes.remove_beds(t, c)[1]),
        ("bed_status", lambda c: changes.set_bed_status(t, c)[1]),
        ("register_inventory", lambda c: changes.register_inventory(t, c)[1].select("seq", "accepted", "reason")),
    ]:
        parts.append(fn(rq.commands_of(classified, kind)).select(F.lit(kind).alias("kind"), "accepted", "reason"))
    reads = rq.commands_of(classified, "mark_read")
    known = t.notification.select(F.col("notification_id").alias("target_id")).distinct().withColumn("_k", F.lit(True))
    reads = reads.join(known, "target_id", "left")
    reason = F.when(~F.col("valid"), "malformed").when(F.col("_k").isNull(), "notification_missing")
    parts.append(reads.select(F.lit("mark_read").alias("kind"), reason.isNull().alias("accepted"), reason.alias("reason")))
    unknown = classified.filter(F.col("kind") == "unknown").select(
        F.lit("unknown").alias("kind"), F.lit(False).alias("accepted"), F.lit("unknown_route").alias("reason"))
    parts.append(unknown)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("kind", "accepted", "reason").agg(F.count(F.lit(1)).alias("requests"))


@_stores_result
def roll_forward(spark, root):
    """Apply all requests and stock movements together in arrival order; every changed table is
    written in one version, malformed requests to a quarantine.  Returns every outcome."""
    t = _tables(spark, root)
    classified = cut_packed(_classified(t))
    tables, outcomes = forward.roll_forward(t, classified)
    out = output_dir(spark, "roll_forward")
    rq.quarantine(classified).write.mode("errorifexists").parquet(f"{out}/quarantine")
    outcomes.write.mode("errorifexists").parquet(f"{out}/outcomes")
    snap.write_snapshot(tables, f"{out}/snapshot")
    return spark.read.parquet(f"{out}/outcomes")


@_stores_result
def snapshot_changes(spark, root):
    """Roll the snapshot forward and write what that changes, value by value, beside the new version."""
    t = _tables(spark, root)
    tables, _ = forward.roll_forward(t, cut_packed(_classified(t)))
    tables = {name: cut_packed(rows) for name, rows in tables.items()}
    return _persist(spark, "snapshot_changes", tables, changes_between(t, tables), "changes")


# --------------------------------------------------------------------------- triggers and rules

@_stores_result
def admission_effects(spark, root):
    t = _tables(spark, root)
    tables, rows = reactions.admission_effects(t)
    return _persist(spark, "admission_effects", tables, rows, "rows")


@_stores_result
def discharge_effects(spark, root):
    t = _tables(spark, root)
    tables, rows = reactions.discharge_effects(t)
    return _persist(spark, "discharge_effects", tables, rows, "rows")


@_stores_result
def expire_fatigue(spark, root):
    t = _tables(spark, root)
    doctor = reactions.expire_fatigue(t.doctor)
    return _persist(spark, "expire_fatigue", {"doctor": doctor},
                    doctor.select("doctor_id", "availability_status", "fatigued_until"), "doctors")


def detect_fatigue(spark, root):
    return reactions.detect_fatigue(_tables(spark, root))


def fatigue_episodes(spark, root):
    return fatigue.fatigue_episodes(_tables(spark, root))


def fatigue_summary(spark, root):
    return fatigue.fatigue_summary(_tables(spark, root))


@_stores_result
def apply_stock_movements(spark, root):
    t = _tables(spark, root)
    tables, out = stock.apply_stock_movements(t)
    return _persist(spark, "apply_stock_movements", tables, out)


@_stores_result
def low_stock_alerts(spark, root):
    t = _tables(spark, root)
    alerts = stock.low_stock_alerts(t)
    out = output_dir(spark, "low_stock_alerts")
    alerts.write.mode("errorifexists").parquet(f"{out}/alerts")
    back = spark.read.parquet(f"{out}/alerts")
    snap.write_snapshot({"notification": stock.append_alerts(t.notification, back)}, f"{out}/snapshot")
    return back


@_stores_result
def stock_positions(spark, root):
    t = _tables(spark, root)
    tables, pos = stock.stock_positions(t)
    return _persist(spark, "stock_positions", tables, pos, "positions")


def alert_inbox(spark, root):
    """Unread stored notifications plus the movement feed's alerts, newest first."""
    t = _tables(spark, root)
    alerts = stock.low_stock_alerts(t)
    stored = t.notification.filter(F.col("is_read") == F.lit(False)).select(
        F.lit("stored").alias("source"), "notification_id", "message", "type", "created_at")
    new = alerts.select(F.lit("alert").alias("source"), F.col("seq").alias("notification_id"), "message", "type",
                        "created_at")
    return stored.unionByName(new).orderBy(*reports.newest_first())


def readiness_after_movements(spark, root):
    t = _tables(spark, root)
    _, pos = stock.stock_positions(t)
    after = t.inventory.select("inventory_id", "hospital_id", "threshold_level").join(
        pos.select("inventory_id", "quantity_after"), "inventory_id")
    return reports.emergency_readiness(t, stock=after, quantity_col="quantity_after")


# --------------------------------------------------------------------------- snapshots

def load_snapshot(spark, root):
    return _load_snapshot(spark, root)


@_stores_result
def write_snapshot(spark, root):
    """Write the ten state tables as one committed version; rows read back per table."""
    from wardflow.sources.schemas import STATE_TABLES

    t = _tables(spark, root)
    out = output_dir(spark, "write_snapshot")
    _, counts = snap.write_snapshot({name: t[name] for name in STATE_TABLES}, f"{out}/snapshot")
    return counts


def upgrade_schema(spark, root):
    """Upgrade the older layout derived from the snapshot; the upgraded tables are
    written as one version and the admissions returned from it."""
    t = _tables(spark, root)
    up = snap.upgrade_schema(snap.older_layout(t))
    out = output_dir(spark, "upgrade_schema")
    snap.write_snapshot(up, f"{out}/snapshot")
    back = snap.read_snapshot(spark, f"{out}/snapshot")
    return back["admission"].select("admission_id", "admission_date")


@_stores_result
def startup_maintenance(spark, root):
    """The start-up job: bring the stored tables to the current layout, provision missing
    accounts, expire due fatigue; the resulting tables are written as one version.
    What the tables hold already stays.  Returns the rows written per table."""
    t = _tables(spark, root)
    up = snap.upgrade_schema({name: t[name] for name in ("admission", "doctor", "users", "notification")})
    t2 = t.replace(**up)
    new_accounts = changes.provision_accounts(t2)
    users = changes.append_accounts(t2, new_accounts, "2026-01-01 00:00:00")
    doctor = reactions.expire_fatigue(t2.doctor)
    out = output_dir(spark, "startup_maintenance")
    _, counts = snap.write_snapshot(
        {"admission": up["admission"], "doctor": doctor, "users": users, "notification": up["notification"]},
        f"{out}/snapshot")
    return counts


# --------------------------------------------------------------------------- repairs

@_stores_result
def clean_snapshot(spark, root):
    """Write the sound rows as one snapshot version, and the refused ones with all their
    columns and the reason to a quarantine folder; returns the refused rows' keys."""
    judged = repairs.judge_snapshot(_tables(spark, root))
    out = output_dir(spark, "clean_snapshot")
    for table, rows in judged.items():
        rows.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/quarantine/{table}")
    snap.write_snapshot({table: rows.filter(F.col("reason").isNull()).drop("reason")
                         for table, rows in judged.items()}, f"{out}/snapshot")
    return repairs.refused_rows({table: spark.read.parquet(f"{out}/quarantine/{table}") for table in judged})


@_stores_result
def merge_stock(spark, root):
    tables, rows = repairs.merge_stock(_tables(spark, root))
    return _persist(spark, "merge_stock", tables, rows, "rows")


# --------------------------------------------------------------------------- history

def bed_turnover(spark, root):
    return history.bed_turnover(_tables(spark, root))


def readmission_report(spark, root):
    return history.readmission_report(_tables(spark, root))


def occupancy_history(spark, root):
    return history.occupancy_history(_tables(spark, root))


def stock_burn_rate(spark, root):
    return history.stock_burn_rate(_tables(spark, root))
