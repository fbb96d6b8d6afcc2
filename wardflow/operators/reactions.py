"""Reactive rules: the admission and discharge triggers and the fatigue rule.

The triggers are set operations (a distinct key list joined back to the bed and
doctor tables).  Fatigue detection counts a doctor's Critical admissions in a
trailing 12-hour range.  A range frame partitioned only by doctor would put a
doctor who holds a third of the admissions into one task, so rows are also split
by calendar day: each row lands in its own day and, as context, in the next one.
A 12-hour look-back never reaches further than the previous day, so every count
is exact while the largest window partition is one doctor-day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.text import is_active, is_value
from wardflow.sources.schemas import DOCTOR
from wardflow.sources.tables import Tables

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros(c) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone (zone independent)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def hours(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(n))


def _entity_rows(bed: DataFrame, doctor: DataFrame) -> DataFrame:
    return bed.select(F.lit("bed").alias("entity"), F.col("bed_id").alias("id"), "status").unionByName(
        doctor.select(F.lit("doctor").alias("entity"), F.col("doctor_id").alias("id"),
                      F.col("availability_status").alias("status"))
    )


def _flag(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    k = keys.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_hit", F.lit(True))
    return df.join(k, key, "left").withColumn("_hit", F.coalesce("_hit", F.lit(False)))


def admission_effects(t: Tables, inserted: DataFrame | None = None):
    """Beds of inserted admissions become Occupied and their doctors Busy,
    unconditionally.  `inserted` defaults to the Active admission rows."""
    inserted = t.admission.filter(is_active("status")) if inserted is None else inserted
    bed = _flag(t.bed, inserted, "bed_id")
    bed = bed.withColumn("status", F.when(F.col("_hit"), F.lit("Occupied")).otherwise(F.col("status"))).drop("_hit")
    doc = _flag(t.doctor, inserted, "doctor_id")
    doc = doc.withColumn(
        "availability_status", F.when(F.col("_hit"), F.lit("Busy")).otherwise(F.col("availability_status"))
    ).drop("_hit")
    return {"bed": bed, "doctor": doc}, _entity_rows(bed, doc)


def discharge_effects(t: Tables, changed: DataFrame | None = None, since: str = "2025-12-01"):
    """Beds of discharged admissions become Available, and so do their doctors unless
    an Active admission still names them (overwriting any status; fatigued_until is
    left as stored).  `changed` defaults to Discharged rows with a discharge date
    on or after `since`."""
    if changed is None:
        changed = t.admission.filter(
            is_value("status", "Discharged") & (F.col("discharge_date") >= F.lit(since).cast("date"))
        )
    bed = _flag(t.bed, changed, "bed_id")
    bed = bed.withColumn("status", F.when(F.col("_hit"), F.lit("Available")).otherwise(F.col("status"))).drop("_hit")
    still = t.admission.filter(is_active("status")).select("doctor_id").distinct()
    freed = changed.select("doctor_id").distinct().join(still, "doctor_id", "left_anti")
    doc = _flag(t.doctor, freed, "doctor_id")
    doc = doc.withColumn(
        "availability_status", F.when(F.col("_hit"), F.lit("Available")).otherwise(F.col("availability_status"))
    ).drop("_hit")
    return {"bed": bed, "doctor": doc}, _entity_rows(bed, doc)


def expire_fatigue(doctor: DataFrame, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Fatigued doctors whose deadline is at or before `as_of` become Available with
    no deadline; a null deadline never expires."""
    due = is_value("availability_status", "Fatigued") & F.coalesce(
        F.col("fatigued_until") <= F.lit(as_of).cast("timestamp_ntz"), F.lit(False)
    )
    return doctor.withColumns(
        {
            "availability_status": F.when(due, F.lit("Available")).otherwise(F.col("availability_status")),
            "fatigued_until": F.when(due, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("fatigued_until")),
        }
    ).select(*DOCTOR.fieldNames())


def critical_admissions(t: Tables, admission: DataFrame | None = None) -> DataFrame:
    """Admission rows whose patient is Critical (ignoring case and spaces)."""
    admission = t.admission if admission is None else admission
    critical = t.patient.filter(is_value("emergency_level", "Critical")).select("patient_id").distinct()
    return admission.join(critical, "patient_id", "left_semi")


def trailing_counts(events: DataFrame, key: str, time_col: str, window_hours: int) -> DataFrame:
    """events plus `count`: rows of the same key with time in [t - window, t],
    both ends and same-instant rows included.

    The window partitions by (key, day); each row is copied into the next day as
    context so that look-backs across midnight stay exact.
    """
    if window_hours > 24:
        raise ValueError("the day-split trailing count supports windows up to 24 hours")
    e = events.withColumn("_us", micros(time_col)).withColumn("_day", F.floor(F.col("_us") / MICROS_PER_DAY))
    own = e.withColumn("_own", F.lit(True))
    ctx = e.withColumn("_day", F.col("_day") + 1).withColumn("_own", F.lit(False))
    w = Window.partitionBy(key, "_day").orderBy("_us").rangeBetween(-window_hours * MICROS_PER_HOUR, 0)
    both = own.unionByName(ctx).withColumn("count", F.count(F.lit(1)).over(w))
    return both.filter("_own").drop("_us", "_day", "_own")


def detect_fatigue(t: Tables, limit: int = 5, window_hours: int = 12, rest_hours: int = 8) -> DataFrame:
    """Critical admissions after which the doctor had `limit` or more Critical
    admissions within `window_hours`, with the rest deadline they set."""
    crit = critical_admissions(t).select("admission_id", "doctor_id", "admission_date")
    counted = trailing_counts(crit, "doctor_id", "admission_date", window_hours)
    return counted.filter(F.col("count") >= limit).select(
        "admission_id",
        "doctor_id",
        "admission_date",
        F.col("count").cast("long").alias("critical_count"),
        (F.col("admission_date") + hours(rest_hours)).alias("fatigued_until"),
    )


DETECT_FATIGUE_SQL = """
WITH c AS (SELECT admission_id, doctor_id, admission_date FROM admission
           WHERE patient_id IN (SELECT patient_id FROM patient WHERE lower(trim(emergency_level)) = 'critical')),
w AS (SELECT *, count(*) OVER (PARTITION BY doctor_id ORDER BY admission_date
                               RANGE BETWEEN INTERVAL 12 HOURS PRECEDING AND CURRENT ROW) AS n FROM c)
SELECT admission_id, doctor_id, admission_date, n::BIGINT AS critical_count,
       admission_date + INTERVAL 8 HOURS AS fatigued_until
FROM w WHERE n >= 5
"""

EXPIRE_FATIGUE_SQL = """
SELECT doctor_id,
       CASE WHEN due THEN 'Available' ELSE availability_status END AS availability_status,
       CASE WHEN due THEN NULL ELSE fatigued_until END AS fatigued_until
FROM (SELECT *, coalesce(lower(trim(availability_status)) = 'fatigued'
                         AND fatigued_until <= TIMESTAMP '2026-01-01 00:00:00', false) AS due FROM doctor) d
"""

ADMISSION_EFFECTS_SQL = """
SELECT 'bed' AS entity, b.bed_id AS id,
       CASE WHEN EXISTS (SELECT 1 FROM admission a WHERE a.bed_id = b.bed_id AND lower(trim(a.status)) = 'active')
            THEN 'Occupied' ELSE b.status END AS status
FROM bed b
UNION ALL
SELECT 'doctor', d.doctor_id,
       CASE WHEN EXISTS (SELECT 1 FROM admission a WHERE a.doctor_id = d.doctor_id AND lower(trim(a.status)) = 'active')
            THEN 'Busy' ELSE d.availability_status END
FROM doctor d
"""

DISCHARGE_EFFECTS_SQL = """
WITH ch AS (SELECT bed_id, doctor_id FROM admission
            WHERE lower(trim(status)) = 'discharged' AND discharge_date >= DATE '2025-12-01'),
freed AS (SELECT DISTINCT doctor_id FROM ch WHERE doctor_id NOT IN
          (SELECT doctor_id FROM admission WHERE lower(trim(status)) = 'active'))
SELECT 'bed' AS entity, b.bed_id AS id,
       CASE WHEN b.bed_id IN (SELECT bed_id FROM ch) THEN 'Available' ELSE b.status END AS status
FROM bed b
UNION ALL
SELECT 'doctor', d.doctor_id,
       CASE WHEN d.doctor_id IN (SELECT doctor_id FROM freed) THEN 'Available' ELSE d.availability_status END
FROM doctor d
"""
