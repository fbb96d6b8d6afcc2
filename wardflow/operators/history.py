"""Capacity reports over the whole admission history and the movement feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.numeric import percent_1dp
from wardflow.functions.text import is_active
from wardflow.operators.stock import movement_outcomes
from wardflow.sources.tables import Tables

BED_TURNOVER_SQL = """
WITH stays AS (
    SELECT *, greatest(discharge_date::TIMESTAMP, admission_date) AS ends FROM admission),
ordered AS (
    SELECT bed_id, admission_date, lag(discharge_date) OVER w AS freed,
           max(CASE WHEN discharge_date IS NOT NULL THEN ends END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free_from
    FROM stays WINDOW w AS (PARTITION BY bed_id ORDER BY admission_date, admission_id)),
gaps AS (
    SELECT bed_id, epoch_us(admission_date - free_from) / 3.6e9 AS hours FROM ordered
    WHERE freed IS NOT NULL AND free_from <= admission_date)
SELECT 'bed' AS entity, b.bed_id AS id, count(hours) AS turnovers, avg(hours) AS mean_gap_hours
FROM bed b LEFT JOIN gaps USING (bed_id) GROUP BY b.bed_id
UNION ALL
SELECT 'ward', w.ward_id, count(hours), avg(hours)
FROM ward w LEFT JOIN bed b USING (ward_id) LEFT JOIN gaps USING (bed_id) GROUP BY w.ward_id
"""


def bed_turnover(t: Tables) -> DataFrame:
    """Per bed and per ward: how often a freed bed was filled again, and after how many hours on average.

    A stay follows another if the bed was discharged just before it and no earlier stay
    overlaps it; stays end at the start of their discharge date.
    """
    order = Window.partitionBy("bed_id").orderBy("admission_date", "admission_id")
    ends = F.when(F.col("discharge_date").isNotNull(), F.greatest(F.col("discharge_date").cast("timestamp_ntz"), "admission_date"))
    stays = t.admission.select(
        "bed_id", "admission_date", F.lag("discharge_date").over(order).alias("freed"),
        F.max(ends).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("free_from"))
    hours = F.timestamp_diff("MICROSECOND", F.col("free_from"), F.col("admission_date")) / 3.6e9
    gaps = stays.where("freed is not null and free_from <= admission_date").groupBy("bed_id").agg(
        F.count("*").alias("n"), F.sum(hours).alias("hours"))
    beds = t.bed.select("bed_id", "ward_id").join(gaps, "bed_id", "left")
    wards = t.ward.select("ward_id").join(beds.groupBy("ward_id").agg(F.sum("n").alias("n"), F.sum("hours").alias("hours")), "ward_id", "left")

    def report(df, entity):
        return df.select(
            F.lit(entity).alias("entity"), F.col(f"{entity}_id").alias("id"), F.coalesce("n", F.lit(0)).alias("turnovers"),
            (F.col("hours") / F.col("n")).alias("mean_gap_hours"))

    return report(beds, "bed").unionByName(report(wards, "ward"))


READMISSION_REPORT_SQL = """
WITH discharges AS (
    SELECT a.*, w.hospital_id, date_diff('day', admission_date::DATE, discharge_date) AS days
    FROM admission a JOIN bed USING (bed_id) JOIN ward w USING (ward_id) WHERE discharge_date >= admission_date::DATE),
judged AS (
    SELECT hospital_id, days, EXISTS (
        SELECT 1 FROM admission b WHERE b.patient_id = d.patient_id
        AND (b.admission_date, b.admission_id) > (d.admission_date, d.admission_id)
        AND b.admission_date::DATE BETWEEN d.discharge_date AND d.discharge_date + 30) AS again
    FROM discharges d)
SELECT h.hospital_id, count(days) AS discharges, avg(days) AS mean_stay_days, count(*) FILTER (again) AS readmitted,
       round(count(*) FILTER (again) * 100::DECIMAL(20, 6) / nullif(count(days), 0), 1)::DOUBLE AS readmission_pct
FROM hospital h LEFT JOIN judged USING (hospital_id) GROUP BY h.hospital_id
"""


def readmission_report(t: Tables, days: int = 30) -> DataFrame:
    """Per hospital: discharges, mean stay, and how many patients came back within `days` days, anywhere.

    Discharges meet later admissions of the same patient in spans of days + 1 days, so
    a patient with a long history is not compared with all of it.
    """
    day = F.to_date("admission_date")
    span = days + 1
    later = t.admission.select(
        "patient_id", F.floor(F.unix_date(day) / span).alias("span"), day.alias("back"), F.struct("admission_date", "admission_id").alias("place"))
    left = t.admission.where(F.col("discharge_date") >= day).select(
        "admission_id", "bed_id", "patient_id", "discharge_date", F.struct("admission_date", "admission_id").alias("left"),
        F.date_diff("discharge_date", day).alias("days"))
    first = F.floor(F.unix_date("discharge_date") / span)
    again = left.withColumn("span", F.explode(F.array(first, first + 1))).join(
        later, ["patient_id", "span"]).where(
        (F.col("place") > F.col("left")) & F.col("back").between(F.col("discharge_date"), F.date_add("discharge_date", days))).select(
        "admission_id").distinct().withColumn("again", F.lit(1))
    counts = left.join(again, "admission_id", "left").join(t.bed.select("bed_id", "ward_id"), "bed_id").join(
        t.ward.select("ward_id", "hospital_id"), "ward_id").groupBy("hospital_id").agg(
        F.count("*").alias("discharges"), F.avg("days").alias("mean_stay_days"), F.count("again").alias("readmitted"))
    return t.hospital.select("hospital_id").join(counts, "hospital_id", "left").fillna(0, ["discharges", "readmitted"]).select(
        "hospital_id", "discharges", "mean_stay_days", "readmitted",
        F.when(F.col("discharges") > 0, percent_1dp("readmitted", "discharges")).alias("readmission_pct"))


OCCUPANCY_HISTORY_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(admission_date)::DATE, max(admission_date)::DATE, INTERVAL 1 DAY))::DATE AS day FROM admission),
held AS (
    SELECT w.hospital_id, a.bed_id, a.patient_id, d.day FROM admission a JOIN bed USING (bed_id) JOIN ward w USING (ward_id)
    JOIN days d ON d.day >= a.admission_date::DATE AND (d.day < a.discharge_date
        OR a.discharge_date IS NULL AND lower(trim(a.status)) = 'active')),
counts AS (
    SELECT hospital_id, day, count(DISTINCT bed_id) AS beds, count(DISTINCT patient_id) AS patients FROM held GROUP BY ALL),
total AS (SELECT hospital_id, count(*) AS n FROM bed JOIN ward USING (ward_id) GROUP BY ALL)
SELECT h.hospital_id, day, coalesce(n, 0) AS total_beds, coalesce(beds, 0) AS occupied_beds, coalesce(patients, 0) AS patients,
       round(coalesce(beds, 0) * 100::DECIMAL(20, 6) / n, 1)::DOUBLE AS occupancy_pct
FROM hospital h CROSS JOIN days LEFT JOIN total USING (hospital_id) LEFT JOIN counts USING (hospital_id, day)
"""


def _changes(stays: DataFrame, key: str) -> DataFrame:
    """Per hospital and day, how many more of `key` are there: overlapping stays of one count once."""
    order = Window.partitionBy("hospital_id", key).orderBy("day", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = stays.withColumn("day", F.greatest("day", before)).where(F.col("end") > F.col("day"))
    return joined.select("hospital_id", F.inline(F.array(
        F.struct("day", F.lit(1).alias("change")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("change"))))).groupBy(
        "hospital_id", "day").agg(F.sum("change").alias(key))


def occupancy_history(t: Tables) -> DataFrame:
    """Per hospital and day of the admission history: beds, occupied beds, patients and occupancy at the day's end.

    Stays become two changes each, on the first and after the last day, and a running sum
    over the days turns these into counts.
    """
    day = F.to_date("admission_date")
    span = t.admission.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    beds = t.bed.select("bed_id", "ward_id").join(t.ward.select("ward_id", "hospital_id"), "ward_id").select("bed_id", "hospital_id")
    after = F.date_add("last", 1)
    end = F.when(F.col("discharge_date").isNotNull(), F.least("discharge_date", after)).when(is_active("status"), after)
    stays = t.admission.crossJoin(span).select("bed_id", "patient_id", day.alias("day"), end.alias("end")).where(
        "end > day").join(beds, "bed_id")
    grid = t.hospital.select("hospital_id").crossJoin(span.where("first is not null")).select(
        "hospital_id", F.explode(F.sequence("first", "last")).alias("day"))
    running = Window.partitionBy("hospital_id").orderBy("day")
    total = beds.groupBy("hospital_id").agg(F.count("*").alias("total_beds"))
    both = grid.join(_changes(stays, "bed_id"), ["hospital_id", "day"], "left").join(_changes(stays, "patient_id"), ["hospital_id", "day"], "left")
    counted = both.select(
        "hospital_id", "day", F.coalesce(F.sum("bed_id").over(running), F.lit(0)).alias("occupied_beds"),
        F.coalesce(F.sum("patient_id").over(running), F.lit(0)).alias("patients")).join(total, "hospital_id", "left").fillna(0, ["total_beds"])
    return counted.select(
        "hospital_id", "day", "total_beds", "occupied_beds", "patients",
        F.when(F.col("total_beds") > 0, percent_1dp("occupied_beds", "total_beds")).alias("occupancy_pct"))


def stock_burn_rate(t: Tables) -> DataFrame:
    """Per stock row: what accepted movements used, the use per day of the feed, and the days its stock will last."""
    outcomes = movement_outcomes(t).where("accepted").select("seq", "inventory_id", "new_quantity")
    uses = t.stock_movement.where("action = 'use'").select("seq", F.col("amount").cast("long").alias("used")).dropDuplicates(["seq"])
    totals = outcomes.join(uses, "seq", "left").groupBy("inventory_id").agg(
        F.sum("used").alias("used"), F.max_by("new_quantity", "seq").alias("left"))
    days = t.stock_movement.agg((F.date_diff(F.to_date(F.max("ts")), F.to_date(F.min("ts"))) + 1).alias("days"))
    per_day = F.col("used") / F.col("days")
    return t.inventory.join(totals, "inventory_id", "left").crossJoin(days).withColumn("used", F.coalesce("used", F.lit(0))).select(
        "inventory_id", "used", F.coalesce(per_day, F.lit(0.0)).alias("use_per_day"),
        F.when(per_day > 0, F.coalesce("left", "quantity") / per_day).alias("cover_days"))
