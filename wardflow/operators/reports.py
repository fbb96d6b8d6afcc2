"""Read reports over the snapshot tables.

Every report is a lazy DataFrame plan.  Dimension tables are joined without
broadcast hints: adaptive execution broadcasts a side only after measuring it, so
nothing is broadcast on a guess when the tables grow.  Aggregations are written
so that partial (map-side) aggregation runs before every shuffle, and counts of
distinct keys are taken as two grouped steps, which spreads a hot group key
(a doctor holding a third of all admissions, say) over many tasks.

Each report that has a plain SQL statement of its result carries it as a
`*_SQL` constant over tables registered under their own names; the tests run it
with DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.numeric import percent_1dp
from wardflow.functions.rules import ALLOWED_BED_TYPES, ALLOWED_SPECIALIZATIONS, rule_frame
from wardflow.functions.text import (
    bed_status_rank,
    is_active,
    is_value,
    norm,
    severity_rank,
)
from wardflow.sources.tables import Tables


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def active_admissions_only(admission: DataFrame) -> DataFrame:
    """Admission rows whose status is Active.  The plain null test is pushed into
    the Parquet reader; the normalised comparison runs right after the scan."""
    return admission.filter(F.col("status").isNotNull() & is_active("status"))


# --------------------------------------------------------------------------- dashboard

DASHBOARD_SQL = """
SELECT
  (SELECT count(*) FROM patient) AS total_patients,
  (SELECT count(*) FROM admission WHERE lower(trim(status)) = 'active') AS active_admissions,
  (SELECT count(*) FROM bed WHERE lower(trim(status)) = 'available') AS available_beds,
  (SELECT count(*) FROM bed WHERE lower(trim(status)) = 'occupied') AS occupied_beds,
  (SELECT count(*) FROM doctor WHERE lower(trim(availability_status)) = 'available') AS available_doctors,
  (SELECT count(*) FROM doctor WHERE lower(trim(availability_status)) = 'fatigued') AS fatigued_doctors,
  (SELECT count(*) FROM inventory WHERE quantity < threshold_level) AS low_stock_items,
  (SELECT count(*) FROM admission a JOIN patient p ON a.patient_id = p.patient_id
     WHERE lower(trim(a.status)) = 'active' AND lower(trim(p.emergency_level)) = 'critical') AS critical_patients,
  (SELECT count(*) FROM hospital) AS total_hospitals
"""


def dashboard(t: Tables) -> DataFrame:
    """One row of hospital-wide counts (the admin dashboard).

    Each table is scanned once into a one-row aggregate; the one-row results are
    then cross-joined, which is safe because every side has exactly one row.
    """
    patients = t.patient.agg(F.count(F.lit(1)).alias("total_patients"))
    admissions = t.admission.agg(_count_if(is_active("status")).alias("active_admissions"))
    beds = t.bed.agg(
        _count_if(is_value("status", "Available")).alias("available_beds"),
        _count_if(is_value("status", "Occupied")).alias("occupied_beds"),
    )
    doctors = t.doctor.agg(
        _count_if(is_value("availability_status", "Available")).alias("available_doctors"),
        _count_if(is_value("availability_status", "Fatigued")).alias("fatigued_doctors"),
    )
    stock = t.inventory.agg(_count_if(F.col("quantity") < F.col("threshold_level")).alias("low_stock_items"))
    critical = (
        active_admissions_only(t.admission)
        .select("patient_id")
        .join(t.patient.filter(is_value("emergency_level", "Critical")).select("patient_id"), "patient_id")
        .agg(F.count(F.lit(1)).alias("critical_patients"))
    )
    hospitals = t.hospital.agg(F.count(F.lit(1)).alias("total_hospitals"))
    out = patients
    for part in (admissions, beds, doctors, stock, critical, hospitals):
        out = out.crossJoin(part)
    return out.select(
        *[
            _zero(c)
            for c in (
                "total_patients",
                "active_admissions",
                "available_beds",
                "occupied_beds",
                "available_doctors",
                "fatigued_doctors",
                "low_stock_items",
                "critical_patients",
                "total_hospitals",
            )
        ]
    )


DOCTOR_DASHBOARD_SQL = """
WITH a AS (
  SELECT a.doctor_id, a.patient_id,
         CASE WHEN lower(trim(a.status)) = 'active' THEN 1 ELSE 0 END AS active,
         CASE WHEN lower(trim(a.status)) = 'active' THEN coalesce(c.n, 0) ELSE 0 END AS crit
  FROM admission a
  LEFT JOIN (SELECT patient_id, count(*) AS n FROM patient
             WHERE lower(trim(emergency_level)) = 'critical' GROUP BY patient_id) c
    ON a.patient_id = c.patient_id
), per AS (
  SELECT doctor_id, count(DISTINCT patient_id) AS total_patients,
         sum(active)::BIGINT AS active_admissions, sum(crit)::BIGINT AS critical_patients
  FROM a GROUP BY doctor_id
)
SELECT d.doctor_id, coalesce(p.total_patients, 0)::BIGINT AS total_patients,
       coalesce(p.active_admissions, 0)::BIGINT AS active_admissions,
       0::BIGINT AS available_beds, 0::BIGINT AS occupied_beds, 0::BIGINT AS available_doctors,
       CASE WHEN lower(trim(d.availability_status)) = 'fatigued' THEN 1 ELSE 0 END::BIGINT AS fatigued_doctors,
       0::BIGINT AS low_stock_items, coalesce(p.critical_patients, 0)::BIGINT AS critical_patients,
       0::BIGINT AS total_hospitals
FROM doctor d LEFT JOIN per p ON d.doctor_id = p.doctor_id
"""


def doctor_patient_counts(t: Tables) -> DataFrame:
    """Per doctor_id: distinct patients ever admitted, Active admissions, Active
    admissions of Critical patients.

    Grouping first by (doctor, patient) and then by doctor keeps the distinct
    count exact while a hot doctor's rows are still combined map-side.
    """
    critical = (
        t.patient.filter(is_value("emergency_level", "Critical")).groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    )
    a = (
        t.admission.select("doctor_id", "patient_id", is_active("status").alias("active"))
        .join(critical, "patient_id", "left")
        .select(
            "doctor_id",
            "patient_id",
            F.col("active").cast("long").alias("active"),
            F.when(F.col("active"), F.coalesce(F.col("n"), F.lit(0))).otherwise(0).cast("long").alias("crit"),
        )
    )
    per_pair = a.groupBy("doctor_id", "patient_id").agg(F.sum("active").alias("active"), F.sum("crit").alias("crit"))
    return per_pair.groupBy("doctor_id").agg(
        F.count("patient_id").alias("total_patients"),
        F.sum("active").alias("active_admissions"),
        F.sum("crit").alias("critical_patients"),
    )


def doctor_dashboard(t: Tables, doctor_id: int | None = None) -> DataFrame:
    """The dashboard as each doctor sees it; hospital-wide figures are zeroed."""
    doctors = t.doctor if doctor_id is None else t.doctor.filter(F.col("doctor_id") == F.lit(doctor_id))
    zero = F.lit(0).cast("long")
    return doctors.select("doctor_id", "availability_status").join(doctor_patient_counts(t), "doctor_id", "left").select(
        "doctor_id",
        _zero("total_patients"),
        _zero("active_admissions"),
        zero.alias("available_beds"),
        zero.alias("occupied_beds"),
        zero.alias("available_doctors"),
        is_value("availability_status", "Fatigued").cast("long").alias("fatigued_doctors"),
        zero.alias("low_stock_items"),
        _zero("critical_patients"),
        zero.alias("total_hospitals"),
    )


# --------------------------------------------------------------------------- hospitals and wards

HOSPITAL_SUMMARY_SQL = """
WITH w AS (SELECT DISTINCT ward_id, hospital_id FROM ward),
hb AS (
  SELECT w.hospital_id, b.bed_id,
         sum(CASE WHEN lower(trim(b.status)) = 'available' THEN 1 ELSE 0 END) AS avail
  FROM w JOIN bed b ON b.ward_id = w.ward_id GROUP BY w.hospital_id, b.bed_id
),
hw AS (SELECT hospital_id, count(*) AS total_wards FROM w GROUP BY hospital_id),
hbs AS (SELECT hospital_id, count(*) AS total_beds, sum(avail) AS available_beds FROM hb GROUP BY hospital_id)
SELECT h.hospital_id, h.name, h.location, h.contact_no,
       coalesce(hw.total_wards, 0)::BIGINT AS total_wards,
       coalesce(hbs.total_beds, 0)::BIGINT AS total_beds,
       coalesce(hbs.available_beds, 0)::BIGINT AS available_beds
FROM hospital h LEFT JOIN hw ON h.hospital_id = hw.hospital_id
LEFT JOIN hbs ON h.hospital_id = hbs.hospital_id
"""


def _hospital_wards(t: Tables) -> DataFrame:
    return t.ward.select("ward_id", "hospital_id").distinct()


def _hospital_bed_counts(t: Tables) -> DataFrame:
    """Per hospital: distinct wards, distinct beds and bed rows by status.

    Beds are first combined per (hospital, bed) so the hospital-level shuffle
    carries one row per bed and group, never one row per input row.
    """
    wards = _hospital_wards(t)
    per_bed = (
        t.bed.select("bed_id", "ward_id", "status")
        .join(wards, "ward_id")
        .groupBy("hospital_id", "bed_id")
        .agg(
            _count_if(is_value("status", "Available")).alias("avail"),
            _count_if(is_value("status", "Occupied")).alias("occ"),
            _count_if(is_value("status", "Maintenance")).alias("maint"),
        )
    )
    beds = per_bed.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("total_beds"),
        F.sum("avail").alias("available_beds"),
        F.sum("occ").alias("occupied_beds"),
        F.sum("maint").alias("maintenance_beds"),
    )
    ward_counts = wards.groupBy("hospital_id").agg(F.count(F.lit(1)).alias("total_wards"))
    return ward_counts.join(beds, "hospital_id", "full")


def hospital_summary(t: Tables) -> DataFrame:
    """Every hospital with its wards, beds and available beds; empty hospitals get 0."""
    counts = _hospital_bed_counts(t)
    return (
        t.hospital.join(counts, "hospital_id", "left")
        .select(
            "hospital_id",
            "name",
            "location",
            "contact_no",
            _zero("total_wards"),
            _zero("total_beds"),
            _zero("available_beds"),
        )
        .orderBy("hospital_id")
    )


WARD_OCCUPANCY_SQL = """
SELECT w.ward_id, w.ward_type, w.capacity,
       coalesce(b.total_beds, 0)::BIGINT AS total_beds,
       coalesce(b.available_beds, 0)::BIGINT AS available_beds,
       coalesce(b.occupied_beds, 0)::BIGINT AS occupied_beds
FROM ward w LEFT JOIN (
  SELECT ward_id, count(*) AS total_beds,
         sum(CASE WHEN lower(trim(status)) = 'available' THEN 1 ELSE 0 END) AS available_beds,
         sum(CASE WHEN lower(trim(status)) = 'occupied' THEN 1 ELSE 0 END) AS occupied_beds
  FROM bed GROUP BY ward_id) b ON w.ward_id = b.ward_id
"""


def ward_occupancy(t: Tables) -> DataFrame:
    """Every ward with its bed counts; wards without beds get zeros."""
    beds = t.bed.groupBy("ward_id").agg(
        F.count(F.lit(1)).alias("total_beds"),
        _count_if(is_value("status", "Available")).alias("available_beds"),
        _count_if(is_value("status", "Occupied")).alias("occupied_beds"),
    )
    return (
        t.ward.select("ward_id", "ward_type", "capacity")
        .join(beds, "ward_id", "left")
        .select("ward_id", "ward_type", "capacity", _zero("total_beds"), _zero("available_beds"), _zero("occupied_beds"))
        .orderBy("ward_id")
    )


EMERGENCY_READINESS_SQL_TEMPLATE = """
WITH w AS (SELECT DISTINCT ward_id, hospital_id FROM ward),
hb AS (
  SELECT w.hospital_id, b.bed_id,
         sum(CASE WHEN lower(trim(b.status)) = 'available' THEN 1 ELSE 0 END) AS avail,
         sum(CASE WHEN lower(trim(b.status)) = 'occupied' THEN 1 ELSE 0 END) AS occ,
         sum(CASE WHEN lower(trim(b.status)) = 'maintenance' THEN 1 ELSE 0 END) AS maint
  FROM w JOIN bed b ON b.ward_id = w.ward_id GROUP BY w.hospital_id, b.bed_id
),
hw AS (SELECT hospital_id, count(*) AS total_wards FROM w GROUP BY hospital_id),
hbs AS (SELECT hospital_id, count(*) AS total_beds, sum(avail) AS available_beds,
               sum(occ) AS occupied_beds, sum(maint) AS maintenance_beds FROM hb GROUP BY hospital_id),
ls AS (SELECT hospital_id, count(*) AS low_stock_count FROM {inventory}
       WHERE {quantity} <= threshold_level GROUP BY hospital_id),
bh AS (SELECT DISTINCT b.bed_id, w.hospital_id FROM bed b JOIN w ON b.ward_id = w.ward_id),
aa AS (SELECT bh.hospital_id, count(*) AS active_admissions FROM admission a JOIN bh ON a.bed_id = bh.bed_id
       WHERE lower(trim(a.status)) = 'active' GROUP BY bh.hospital_id)
SELECT h.hospital_id,
       coalesce(hw.total_wards, 0)::BIGINT AS total_wards,
       coalesce(hbs.total_beds, 0)::BIGINT AS total_beds,
       coalesce(hbs.available_beds, 0)::BIGINT AS available_beds,
       coalesce(hbs.occupied_beds, 0)::BIGINT AS occupied_beds,
       coalesce(hbs.maintenance_beds, 0)::BIGINT AS maintenance_beds,
       CASE WHEN coalesce(hbs.total_beds, 0) = 0 THEN NULL
            ELSE ((2000 * hbs.occupied_beds + hbs.total_beds) // (2 * hbs.total_beds)) / 10.0 END AS occupancy_pct,
       coalesce(ls.low_stock_count, 0)::BIGINT AS low_stock_count,
       coalesce(aa.active_admissions, 0)::BIGINT AS active_admissions
FROM hospital h
LEFT JOIN hw ON h.hospital_id = hw.hospital_id
LEFT JOIN hbs ON h.hospital_id = hbs.hospital_id
LEFT JOIN ls ON h.hospital_id = ls.hospital_id
LEFT JOIN aa ON h.hospital_id = aa.hospital_id
"""
EMERGENCY_READINESS_SQL = EMERGENCY_READINESS_SQL_TEMPLATE.format(inventory="inventory", quantity="quantity")


def emergency_readiness(t: Tables, stock: DataFrame | None = None, quantity_col: str = "quantity") -> DataFrame:
    """Per hospital: wards, beds by status, occupancy, low stock (at or below
    threshold) and Active admissions in its beds.

    `stock` replaces the inventory table (with `quantity_col` as the quantity),
    which is how readiness is recomputed after the movement feed.  Active
    admissions are counted per bed before they meet the bed and ward tables, so
    the join carries one row per occupied bed rather than one per admission.
    """
    counts = _hospital_bed_counts(t)
    inv = t.inventory if stock is None else stock
    low = (
        inv.filter(F.col(quantity_col) <= F.col("threshold_level"))
        .groupBy("hospital_id")
        .agg(F.count(F.lit(1)).alias("low_stock_count"))
    )
    per_bed_active = (
        active_admissions_only(t.admission).groupBy("bed_id").agg(F.count(F.lit(1)).alias("n"))
    )
    bed_hospital = t.bed.select("bed_id", "ward_id").join(_hospital_wards(t), "ward_id").select("bed_id", "hospital_id").distinct()
    active = (
        per_bed_active.join(bed_hospital, "bed_id")
        .groupBy("hospital_id")
        .agg(F.sum("n").alias("active_admissions"))
    )
    return (
        t.hospital.select("hospital_id")
        .join(counts, "hospital_id", "left")
        .join(low, "hospital_id", "left")
        .join(active, "hospital_id", "left")
        .select(
            "hospital_id",
            _zero("total_wards"),
            _zero("total_beds"),
            _zero("available_beds"),
            _zero("occupied_beds"),
            _zero("maintenance_beds"),
            percent_1dp(F.coalesce("occupied_beds", F.lit(0)), F.coalesce("total_beds", F.lit(0))).alias("occupancy_pct"),
            _zero("low_stock_count"),
            _zero("active_admissions"),
        )
        .orderBy("hospital_id")
    )


# --------------------------------------------------------------------------- patients

PATIENT_ROSTER_SQL = """
SELECT p.patient_id, p.name, p.age, p.gender, p.emergency_level,
       CASE WHEN a.admission_id IS NOT NULL THEN 'Admitted' ELSE 'Not Admitted' END AS current_status,
       a.admission_id
FROM patient p LEFT JOIN (SELECT admission_id, patient_id FROM admission
                          WHERE lower(trim(status)) = 'active') a ON p.patient_id = a.patient_id
"""


def patient_roster(t: Tables) -> DataFrame:
    """Every patient, one row per Active admission (or one row with none), by severity."""
    active = active_admissions_only(t.admission).select("patient_id", "admission_id")
    return (
        t.patient.join(active, "patient_id", "left")
        .select(
            "patient_id",
            "name",
            "age",
            "gender",
            "emergency_level",
            F.when(F.col("admission_id").isNotNull(), "Admitted").otherwise("Not Admitted").alias("current_status"),
            "admission_id",
        )
        .orderBy(severity_rank("emergency_level"), "patient_id", "admission_id")
    )


DOCTOR_PATIENT_ROSTER_SQL = """
SELECT a.doctor_id, p.patient_id, p.name, p.age, p.gender, p.emergency_level,
       'Admitted' AS current_status, a.admission_id
FROM admission a JOIN patient p ON a.patient_id = p.patient_id
WHERE lower(trim(a.status)) = 'active' AND a.doctor_id IN (SELECT doctor_id FROM doctor)
"""


def doctor_patient_roster(t: Tables, doctor_id: int | None = None) -> DataFrame:
    """Per doctor, the patients held through Active admissions (the doctor's roster view)."""
    active = active_admissions_only(t.admission).select("admission_id", "patient_id", "doctor_id")
    if doctor_id is not None:
        active = active.filter(F.col("doctor_id") == F.lit(doctor_id))
    return (
        active.join(t.doctor.select("doctor_id"), "doctor_id", "left_semi")
        .join(t.patient, "patient_id")
        .select(
            "doctor_id",
            "patient_id",
            "name",
            "age",
            "gender",
            "emergency_level",
            F.lit("Admitted").alias("current_status"),
            "admission_id",
        )
        .orderBy("doctor_id", severity_rank("emergency_level"), "patient_id", "admission_id")
    )


TRIAGE_QUEUE_SQL = """
SELECT p.patient_id, p.name, p.age, p.emergency_level FROM patient p
WHERE NOT EXISTS (SELECT 1 FROM admission a WHERE a.patient_id = p.patient_id
                  AND lower(trim(a.status)) = 'active')
"""


def waiting_patients(t: Tables) -> DataFrame:
    """Patient rows with no Active admission (anti join; both keys are never null)."""
    active = active_admissions_only(t.admission).select("patient_id")
    return t.patient.join(active, "patient_id", "left_anti")


def triage_queue(t: Tables) -> DataFrame:
    """Patients without an Active admission, most severe first."""
    return (
        waiting_patients(t)
        .select("patient_id", "name", "age", "emergency_level")
        .orderBy(severity_rank("emergency_level"), "patient_id")
    )


def _with_place(t: Tables, admission: DataFrame) -> DataFrame:
    """Admissions joined to their doctor, bed, ward and hospital; rows with any missing link drop out."""
    return (
        admission.join(t.doctor.select("doctor_id", F.col("name").alias("doctor_name"), "specialization",
                                       "availability_status"), "doctor_id")
        .join(t.bed.select("bed_id", "bed_type", "ward_id"), "bed_id")
        .join(t.ward.select("ward_id", "ward_type", "hospital_id"), "ward_id")
        .join(t.hospital.select("hospital_id", F.col("name").alias("hospital_name")), "hospital_id")
    )


def _history_rows(t: Tables, admission: DataFrame) -> DataFrame:
    """Admissions joined to their patient, doctor, bed, ward and hospital; rows with
    any missing link drop out."""
    return _with_place(t, admission.join(
        t.patient.select("patient_id", F.col("name").alias("patient_name"), F.col("age").alias("patient_age"),
                         "emergency_level"), "patient_id"))


HISTORY_COLUMNS = [
    "admission_id",
    "admission_date",
    "discharge_date",
    "status",
    "doctor_name",
    "specialization",
    "bed_type",
    "ward_type",
    "hospital_name",
]

PATIENT_HISTORY_SQL = """
SELECT a.patient_id, a.admission_id, a.admission_date, a.discharge_date, a.status,
       d.name AS doctor_name, d.specialization, b.bed_type, w.ward_type, h.name AS hospital_name
FROM admission a JOIN patient p ON a.patient_id = p.patient_id
JOIN doctor d ON a.doctor_id = d.doctor_id JOIN bed b ON a.bed_id = b.bed_id
JOIN ward w ON b.ward_id = w.ward_id JOIN hospital h ON w.hospital_id = h.hospital_id
"""


def patient_history(t: Tables, patient_id: int | None = None) -> DataFrame:
    """Each patient's admissions with doctor, bed, ward and hospital context, newest first."""
    adm = t.admission
    if patient_id is not None:
        adm = adm.filter(F.col("patient_id") == F.lit(patient_id))
    return (
        _history_rows(t, adm)
        .select("patient_id", *HISTORY_COLUMNS)
        .orderBy("patient_id", F.col("admission_date").desc(), F.col("admission_id").desc())
    )


#: A task that builds lists of admissions gets about so many.
ADMISSIONS_A_TASK = 100_000


def patient_history_nested(t: Tables) -> DataFrame:
    """Each patient with the nested list of their admissions, newest first.

    The list is built per patient with collect_list and sorted by a struct whose
    leading fields are the sort keys; a patient's history is bounded by their own
    admissions, never by a hot doctor or bed.  Admissions are dealt by patient before
    they are listed, to more tasks the more there are, so a task's memory stays the same.
    """
    first = ["admission_date", "admission_id"]
    element = F.struct(*first, *(c for c in HISTORY_COLUMNS if c not in first)).alias("e")
    rows = _with_place(t, t.admission).select("patient_id", element)
    tasks = -(-t.admission.count() // ADMISSIONS_A_TASK)
    more = tasks > int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, "patient_id") if more else rows.repartition("patient_id")
    hist = rows.join(t.patient.select("patient_id"), "patient_id").groupBy("patient_id").agg(
        F.sort_array(F.collect_list("e"), asc=False).alias("es"))
    hist = hist.select("patient_id", F.transform("es", lambda e: F.struct(*(e[c].alias(c) for c in HISTORY_COLUMNS))).alias(
        "history"))
    empty = F.array().cast(hist.schema["history"].dataType)
    return t.patient.join(hist, "patient_id", "left").select(
        "patient_id", "name", "age", "gender", "emergency_level", F.coalesce("history", empty).alias("history")
    )


# --------------------------------------------------------------------------- doctors

DOCTOR_WORKLOAD_SQL = """
SELECT d.doctor_id, d.name, d.specialization, d.availability_status,
       coalesce(a.n, 0)::BIGINT AS active_patients
FROM doctor d LEFT JOIN (SELECT doctor_id, count(*) AS n FROM admission
                         WHERE lower(trim(status)) = 'active' GROUP BY doctor_id) a
  ON d.doctor_id = a.doctor_id
"""


def active_per_doctor(admission: DataFrame) -> DataFrame:
    """doctor_id, active: number of Active admission rows per doctor."""
    return active_admissions_only(admission).groupBy("doctor_id").agg(F.count(F.lit(1)).alias("active"))


def doctor_workload(t: Tables) -> DataFrame:
    """Every doctor with status and the number of Active admissions they hold."""
    return (
        t.doctor.select("doctor_id", "name", "specialization", "availability_status")
        .join(active_per_doctor(t.admission), "doctor_id", "left")
        .select("doctor_id", "name", "specialization", "availability_status",
                F.coalesce("active", F.lit(0)).cast("long").alias("active_patients"))
        .orderBy("doctor_id")
    )


AVAILABLE_DOCTORS_SQL = """
SELECT doctor_id, name, specialization FROM doctor WHERE lower(trim(availability_status)) = 'available'
"""


def available_doctors(t: Tables) -> DataFrame:
    """Doctors whose availability status is Available, by id."""
    return (
        t.doctor.filter(is_value("availability_status", "Available"))
        .select("doctor_id", "name", "specialization")
        .orderBy("doctor_id")
    )


# --------------------------------------------------------------------------- beds

BED_DIRECTORY_SQL = """
SELECT b.bed_id, b.bed_type, b.status, b.ward_id, w.ward_type, h.hospital_id,
       h.name AS hospital_name, h.location AS hospital_location
FROM bed b JOIN ward w ON b.ward_id = w.ward_id JOIN hospital h ON w.hospital_id = h.hospital_id
"""


def bed_directory(t: Tables, status: str | None = None) -> DataFrame:
    """All beds with ward and hospital, by status (Available, Occupied, Maintenance;
    unknown first) then bed id; optionally only one status."""
    beds = t.bed
    if status is not None:
        beds = beds.filter(is_value("status", status.strip()))
    return (
        beds.join(t.ward.select("ward_id", "ward_type", "hospital_id"), "ward_id")
        .join(t.hospital.select("hospital_id", F.col("name").alias("hospital_name"),
                                F.col("location").alias("hospital_location")), "hospital_id")
        .select("bed_id", "bed_type", "status", "ward_id", "ward_type", "hospital_id", "hospital_name",
                "hospital_location")
        .orderBy(bed_status_rank("status"), "bed_id")
    )


AVAILABLE_BEDS_SQL = """
SELECT b.bed_id, b.bed_type, w.ward_type FROM bed b JOIN ward w ON b.ward_id = w.ward_id
WHERE lower(trim(b.status)) = 'available'
  AND NOT EXISTS (SELECT 1 FROM admission a WHERE a.bed_id = b.bed_id AND lower(trim(a.status)) = 'active')
"""


def free_beds(t: Tables) -> DataFrame:
    """Bed rows marked Available that no Active admission holds."""
    held = active_admissions_only(t.admission).select("bed_id")
    return t.bed.filter(is_value("status", "Available")).join(held, "bed_id", "left_anti")


def available_beds(t: Tables) -> DataFrame:
    """Beds that can take a patient now, with their ward type, by bed id."""
    return (
        free_beds(t)
        .join(t.ward.select("ward_id", "ward_type"), "ward_id")
        .select("bed_id", "bed_type", "ward_type")
        .orderBy("bed_id")
    )


# --------------------------------------------------------------------------- admissions

DETAIL_COLUMNS = [
    "admission_id",
    "admission_date",
    "discharge_date",
    "status",
    "patient_id",
    "patient_name",
    "patient_age",
    "emergency_level",
    "doctor_id",
    "doctor_name",
    "specialization",
    "bed_id",
    "bed_type",
    "ward_type",
    "hospital_name",
]

ADMISSION_DETAILS_SQL = """
SELECT a.admission_id, a.admission_date, a.discharge_date, a.status, a.patient_id,
       p.name AS patient_name, p.age AS patient_age, p.emergency_level, a.doctor_id,
       d.name AS doctor_name, d.specialization, a.bed_id, b.bed_type, w.ward_type, h.name AS hospital_name
FROM admission a JOIN patient p ON a.patient_id = p.patient_id
JOIN doctor d ON a.doctor_id = d.doctor_id JOIN bed b ON a.bed_id = b.bed_id
JOIN ward w ON b.ward_id = w.ward_id JOIN hospital h ON w.hospital_id = h.hospital_id
"""

ACTIVE_ADMISSIONS_SQL = ADMISSION_DETAILS_SQL + " WHERE lower(trim(a.status)) = 'active'"


def admission_detail_rows(t: Tables, doctor_id: int | None = None, active_only: bool = False) -> DataFrame:
    """Every admission with patient, doctor, bed, ward and hospital details, in any order."""
    adm = t.admission
    if active_only:
        adm = active_admissions_only(adm)
    if doctor_id is not None:
        adm = adm.filter(F.col("doctor_id") == F.lit(doctor_id))
    return _history_rows(t, adm).select(*DETAIL_COLUMNS)


def admission_details(t: Tables, doctor_id: int | None = None, active_only: bool = False) -> DataFrame:
    """The admission details, Active first, then newest."""
    rows = admission_detail_rows(t, doctor_id, active_only)
    order = [F.col("admission_date").desc(), F.col("admission_id").desc()]
    if not active_only:
        order = [(~is_active("status")).cast("int")] + order
    return rows.orderBy(*order)


def active_admissions(t: Tables, doctor_id: int | None = None) -> DataFrame:
    """The live overview: admission details of Active admissions, newest first."""
    return admission_details(t, doctor_id, active_only=True)


DOCTOR_ASSIGNMENTS_SQL = """
SELECT d.doctor_id, d.name AS doctor_name, d.specialization, d.availability_status,
       p.patient_id, p.name AS patient_name, p.age, p.emergency_level, a.admission_id, a.admission_date,
       b.bed_type, w.ward_type, h.name AS hospital_name
FROM admission a JOIN patient p ON a.patient_id = p.patient_id
JOIN doctor d ON a.doctor_id = d.doctor_id JOIN bed b ON a.bed_id = b.bed_id
JOIN ward w ON b.ward_id = w.ward_id JOIN hospital h ON w.hospital_id = h.hospital_id
WHERE lower(trim(a.status)) = 'active'
"""


def doctor_assignments(t: Tables) -> DataFrame:
    """Each doctor's current patients with admission, bed, ward and hospital context."""
    return (
        _history_rows(t, active_admissions_only(t.admission))
        .select(
            "doctor_id",
            "doctor_name",
            "specialization",
            "availability_status",
            "patient_id",
            "patient_name",
            F.col("patient_age").alias("age"),
            "emergency_level",
            "admission_id",
            "admission_date",
            "bed_type",
            "ward_type",
            "hospital_name",
        )
        .orderBy("doctor_id", "emergency_level", "admission_id")
    )


DAILY_STATS_SQL = """
WITH ev AS (
  SELECT CAST(admission_date AS DATE) AS day, 1 AS adm, 0 AS dis FROM admission
  UNION ALL
  SELECT discharge_date AS day, 0 AS adm, 1 AS dis FROM admission WHERE discharge_date IS NOT NULL
)
SELECT day, sum(adm)::BIGINT AS admissions, sum(dis)::BIGINT AS discharges
FROM ev GROUP BY day ORDER BY day DESC LIMIT 30
"""

DAILY_NET_CHANGE_SQL = """
SELECT day, admissions, discharges, admissions - discharges AS net_change FROM (
""" + DAILY_STATS_SQL + ") s"


def daily_stats(t: Tables, n: int = 30) -> DataFrame:
    """Admissions and discharges per day for the n latest days with any activity.

    Each admission row becomes its one or two dated events in a single scan; the
    per-day aggregate is tiny after partial aggregation, and the top n days are
    taken with a bounded top-k rather than a full sort.
    """
    events = t.admission.select(
        F.explode(
            F.array(
                F.struct(F.to_date("admission_date").alias("day"), F.lit(1).alias("adm"), F.lit(0).alias("dis")),
                F.struct(F.col("discharge_date").alias("day"), F.lit(0).alias("adm"), F.lit(1).alias("dis")),
            )
        ).alias("e")
    ).select("e.*")
    per_day = events.filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.sum("adm").cast("long").alias("admissions"), F.sum("dis").cast("long").alias("discharges")
    )
    return per_day.orderBy(F.col("day").desc()).limit(n)


def daily_net_change(t: Tables, n: int = 30) -> DataFrame:
    """daily_stats plus the day's net change in census."""
    return daily_stats(t, n).withColumn("net_change", F.col("admissions") - F.col("discharges")).orderBy(
        F.col("day").desc()
    )


# --------------------------------------------------------------------------- stock

INVENTORY_STATUS_SQL = """
SELECT i.inventory_id, r.resource_name, i.quantity, i.threshold_level, h.name AS hospital_name, h.location,
       i.quantity < i.threshold_level AS low_stock,
       CASE WHEN i.threshold_level = 0 THEN NULL
            ELSE sign(i.quantity) * sign(i.threshold_level)
                 * ((2000 * abs(i.quantity::BIGINT) + abs(i.threshold_level)) // (2 * abs(i.threshold_level))) / 10.0
       END AS stock_percent
FROM inventory i JOIN resource_catalog r ON i.resource_id = r.resource_id
JOIN hospital h ON i.hospital_id = h.hospital_id
"""


def inventory_status(t: Tables) -> DataFrame:
    """Every stock row with resource, hospital, low-stock flag (strictly below
    threshold) and exact stock percentage; low rows first."""
    return (
        t.inventory.join(t.resource_catalog, "resource_id")
        .join(t.hospital.select("hospital_id", F.col("name").alias("hospital_name"), "location"), "hospital_id")
        .select(
            "inventory_id",
            "resource_name",
            "quantity",
            "threshold_level",
            "hospital_name",
            "location",
            (F.col("quantity") < F.col("threshold_level")).alias("low_stock"),
            percent_1dp("quantity", "threshold_level").alias("stock_percent"),
        )
        .orderBy(F.col("low_stock").desc(), "quantity", "inventory_id")
    )


STOCK_BANDS_SQL = """
WITH s AS (""" + INVENTORY_STATUS_SQL + """),
c AS (SELECT inventory_id, least(coalesce(stock_percent, 0), 100)::DOUBLE AS pct, low_stock FROM s)
SELECT inventory_id, pct, CASE WHEN pct >= 80 THEN 'ok' WHEN pct >= 40 THEN 'warn' ELSE 'low' END AS band, low_stock
FROM c
"""


def stock_bands(t: Tables) -> DataFrame:
    """Stock rows banded ok (>= 80), warn (>= 40) or low by their capped percentage."""
    pct = F.least(F.coalesce(F.col("stock_percent"), F.lit(0.0)), F.lit(100.0))
    return (
        inventory_status(t)
        .select("inventory_id", pct.alias("pct"), "low_stock")
        .select(
            "inventory_id",
            "pct",
            F.when(F.col("pct") >= 80, "ok").when(F.col("pct") >= 40, "warn").otherwise("low").alias("band"),
            "low_stock",
        )
    )


RESOURCE_SHORTAGE_SQL = """
SELECT i.inventory_id, h.name AS hospital_name, h.location, r.resource_name, i.quantity, i.threshold_level,
       i.threshold_level - i.quantity AS shortage_amount,
       CASE WHEN i.threshold_level = 0 THEN NULL
            ELSE sign(i.quantity) * sign(i.threshold_level)
                 * ((2000 * abs(i.quantity::BIGINT) + abs(i.threshold_level)) // (2 * abs(i.threshold_level))) / 10.0
       END AS stock_pct
FROM inventory i JOIN resource_catalog r ON i.resource_id = r.resource_id
JOIN hospital h ON i.hospital_id = h.hospital_id
WHERE i.quantity < i.threshold_level
"""


def resource_shortage(t: Tables) -> DataFrame:
    """Stock rows below threshold, largest shortage first."""
    return (
        t.inventory.filter(F.col("quantity") < F.col("threshold_level"))
        .join(t.resource_catalog, "resource_id")
        .join(t.hospital.select("hospital_id", F.col("name").alias("hospital_name"), "location"), "hospital_id")
        .select(
            "inventory_id",
            "hospital_name",
            "location",
            "resource_name",
            "quantity",
            "threshold_level",
            (F.col("threshold_level") - F.col("quantity")).alias("shortage_amount"),
            percent_1dp("quantity", "threshold_level").alias("stock_pct"),
        )
        .orderBy(F.col("shortage_amount").desc(), "inventory_id")
    )


# --------------------------------------------------------------------------- notifications

NOTIFICATION_FEED_SQL = """
SELECT notification_id, message, type, is_read, created_at FROM notification WHERE is_read = false
"""

RECENT_NOTIFICATIONS_SQL = """
SELECT notification_id, message, type, is_read, created_at FROM notification
ORDER BY created_at DESC NULLS LAST, notification_id DESC LIMIT 50
"""

def newest_first():
    """created_at descending with nulls last, then notification_id descending."""
    return [F.col("created_at").desc_nulls_last(), F.col("notification_id").desc()]


def notification_feed(t: Tables, unread_only: bool = True, k: int = 50) -> DataFrame:
    """The unread feed, newest first with no limit; or, with unread_only=False, the
    k newest notifications of any read state (a bounded top-k)."""
    cols = ["notification_id", "message", "type", "is_read", "created_at"]
    if unread_only:
        return t.notification.filter(F.col("is_read") == F.lit(False)).select(*cols).orderBy(*newest_first())
    return t.notification.select(*cols).orderBy(*newest_first()).limit(k)


def recent_notifications(t: Tables, k: int = 50) -> DataFrame:
    """The k newest notifications of any read state."""
    return notification_feed(t, unread_only=False, k=k)


# --------------------------------------------------------------------------- search, ids, scope

def search_rows(df: DataFrame, text: str, columns=None) -> DataFrame:
    """Rows whose displayed text (columns joined by spaces, nulls skipped) contains
    `text` as a literal, case-insensitive substring."""
    columns = columns or df.columns
    shown = F.concat_ws(" ", *[F.col(c).cast("string") for c in columns])
    if text == "":
        return df
    return df.filter(F.lower(shown).contains(text.lower()))


SEARCH_PATIENTS_SQL = """
SELECT * FROM (""" + PATIENT_ROSTER_SQL + """) r
WHERE contains(lower(concat_ws(' ', CAST(patient_id AS VARCHAR), name, CAST(age AS VARCHAR), gender,
                               emergency_level, current_status, CAST(admission_id AS VARCHAR))), 'ka')
"""


def search_patients(t: Tables, needle: str = "ka") -> DataFrame:
    """Case-insensitive literal search over the patient roster as displayed."""
    return search_rows(patient_roster(t), needle)


# Key floors the forms use when proposing a new id.
ID_FLOORS = {"admission": ("admission", "admission_id", 600), "bed": ("bed", "bed_id", 100),
             "resource": ("resource_catalog", "resource_id", 0), "inventory": ("inventory", "inventory_id", 0)}

NEXT_IDS_SQL = """
SELECT 'admission' AS table_name, greatest(coalesce(max(admission_id), 600), 600) + 1 AS next_id FROM admission
UNION ALL SELECT 'bed', greatest(coalesce(max(bed_id), 100), 100) + 1 FROM bed
UNION ALL SELECT 'resource', greatest(coalesce(max(resource_id), 0), 0) + 1 FROM resource_catalog
UNION ALL SELECT 'inventory', greatest(coalesce(max(inventory_id), 0), 0) + 1 FROM inventory
"""


def next_ids(t: Tables) -> DataFrame:
    """The next free key per table: the larger of the maximum key and the floor, plus 1."""
    parts = []
    for label, (table, key, floor) in ID_FLOORS.items():
        parts.append(
            t[table].agg(
                (F.greatest(F.coalesce(F.max(key), F.lit(floor)), F.lit(floor)) + 1).cast("long").alias("next_id")
            ).select(F.lit(label).alias("table_name"), "next_id")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SCOPE_BY_ROLE_SQL = """
SELECT u.username, a.admission_id FROM users u JOIN admission a
  ON lower(trim(u.role)) = 'admin'
  OR (lower(trim(u.role)) = 'doctor' AND u.doctor_id IS NOT NULL AND a.doctor_id = u.doctor_id)
"""


def scope_by_role(t: Tables, rows: DataFrame | None = None, principals: DataFrame | None = None) -> DataFrame:
    """Row-level scope: (username, admission_id) pairs each account may see.

    Doctors see the admissions of their own doctor_id (an equi-join).  Admins see
    every row, so their pairs are the product of the admin accounts with the
    admissions.  Unknown roles and doctors without a doctor_id see nothing.
    """
    rows = t.admission if rows is None else rows
    users = t.users if principals is None else principals
    role = norm("role")
    doctors = users.filter((role == "doctor") & F.col("doctor_id").isNotNull()).select("username", "doctor_id")
    doctor_scope = rows.select("admission_id", "doctor_id").join(doctors, "doctor_id").select("username", "admission_id")
    admins = users.filter(role == "admin").select("username")
    admin_scope = rows.select("admission_id").crossJoin(admins).select("username", "admission_id")
    return doctor_scope.unionByName(admin_scope)


# --------------------------------------------------------------------------- assignment options

ELIGIBLE_OPTIONS_SQL = ("""
WITH sp(level, spec) AS (VALUES {spec_rows}),
bt(level, btype) AS (VALUES {bed_rows}),
dc AS (SELECT sp.level, count(*) AS n FROM doctor d JOIN sp ON lower(trim(d.specialization)) = sp.spec
       WHERE lower(trim(d.availability_status)) = 'available' GROUP BY sp.level),
bc AS (SELECT bt.level, count(*) AS n FROM bed b JOIN bt ON lower(trim(b.bed_type)) = bt.btype
       WHERE lower(trim(b.status)) = 'available' GROUP BY bt.level),
q AS (""" + TRIAGE_QUEUE_SQL + """)
SELECT q.patient_id, q.emergency_level, coalesce(dc.n, 0)::BIGINT AS doctor_options,
       coalesce(bc.n, 0)::BIGINT AS bed_options, coalesce(dc.n, 0) > 0 AND coalesce(bc.n, 0) > 0 AS can_admit
FROM q LEFT JOIN dc ON lower(trim(q.emergency_level)) = dc.level
LEFT JOIN bc ON lower(trim(q.emergency_level)) = bc.level
""").replace(
    "{spec_rows}", ", ".join(f"('{l.lower()}', '{v.lower()}')" for l, vs in ALLOWED_SPECIALIZATIONS.items() for v in vs)
).replace(
    "{bed_rows}", ", ".join(f"('{l.lower()}', '{v.lower()}')" for l, vs in ALLOWED_BED_TYPES.items() for v in vs)
)


def options_per_level(t: Tables, doctors: DataFrame, beds: DataFrame) -> DataFrame:
    """level (lower-cased), doctor_options, bed_options: at most four rows.

    Doctors and beds are first counted per normalised specialization and bed type
    (partial aggregation, a few dozen groups), then matched with the fixed rule
    tables; the patient side never meets doctor or bed rows directly.
    """
    spark = t.spark
    spec = doctors.groupBy(norm("specialization").alias("spec")).agg(F.count(F.lit(1)).alias("n"))
    btype = beds.groupBy(norm("bed_type").alias("btype")).agg(F.count(F.lit(1)).alias("n"))
    d = (
        F.broadcast(rule_frame(spark, ALLOWED_SPECIALIZATIONS, "spec"))
        .join(spec, "spec")
        .groupBy("level")
        .agg(F.sum("n").alias("doctor_options"))
    )
    b = (
        F.broadcast(rule_frame(spark, ALLOWED_BED_TYPES, "btype"))
        .join(btype, "btype")
        .groupBy("level")
        .agg(F.sum("n").alias("bed_options"))
    )
    return d.join(b, "level", "full")


def eligible_options(t: Tables) -> DataFrame:
    """Per waiting patient, how many Available doctors and beds the matrix allows."""
    opts = options_per_level(
        t,
        t.doctor.filter(is_value("availability_status", "Available")),
        t.bed.filter(is_value("status", "Available")),
    )
    waiting = waiting_patients(t).select("patient_id", "emergency_level")
    out = waiting.join(F.broadcast(opts), norm("emergency_level") == opts["level"], "left")
    d = F.coalesce(F.col("doctor_options"), F.lit(0)).cast("long")
    b = F.coalesce(F.col("bed_options"), F.lit(0)).cast("long")
    return out.select(
        "patient_id",
        "emergency_level",
        d.alias("doctor_options"),
        b.alias("bed_options"),
        ((d > 0) & (b > 0)).alias("can_admit"),
    )
