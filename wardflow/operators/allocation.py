"""Allocation of waiting patients to Available doctors and free beds.

Levels are served in order Critical, High, Medium, Low.  Within a level the k-th
waiting patient (by id) gets the k-th still unused allowed doctor (by id) and the
k-th still unused allowed free bed (by id); used doctors and beds are gone for
later levels.

Doctors and beds are always taken in id order, so the used ones of a specialization or bed
type are those up to one id.  These few ids are all that a level hands to the next.
Numbers come from a distributed dense numbering, and patients, doctors and beds meet in an
equi-join on them, so no level ever pairs patients with candidates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.rules import ALLOWED_BED_TYPES, ALLOWED_SPECIALIZATIONS
from wardflow.functions.sequence import number_rows
from wardflow.functions.text import LEVELS, is_value, norm
from wardflow.operators.reports import free_beds, waiting_patients
from wardflow.session import cut
from wardflow.sources.tables import Tables


def _unused(candidates: DataFrame, key: str, kinds: list[str], used: dict[str, int]) -> DataFrame:
    """key, k: the candidates of `kinds` beyond the used ones, numbered by id."""
    free = [(F.col("kind") == kind.lower()) & (F.col(key) > used.get(kind, -(2**63))) for kind in kinds]
    return number_rows(candidates.filter(reduce(lambda a, b: a | b, free)).select(key), [key], name="k")


def allocate_admissions(t: Tables) -> DataFrame:
    """patient_id, doctor_id, bed_id for every allocated waiting patient."""
    waiting = waiting_patients(t).select("patient_id", norm("emergency_level").alias("level")).filter(
        F.col("level").isin([level.lower() for level in LEVELS]))
    patients = number_rows(waiting, ["patient_id"], ["level"], name="k")
    waiting_now = {r.level: r.n for r in patients.groupBy("level").agg(F.count(F.lit(1)).alias("n")).collect()}
    doctors = cut(t.doctor.filter(is_value("availability_status", "Available")).select(
        "doctor_id", norm("specialization").alias("kind")))
    beds = cut(free_beds(t).select("bed_id", norm("bed_type").alias("kind")))
    used_doctors: dict[str, int] = {}
    used_beds: dict[str, int] = {}
    served = []
    for level in LEVELS:
        sides = [(_unused(doctors, "doctor_id", ALLOWED_SPECIALIZATIONS[level], used_doctors), "doctor_id",
                  ALLOWED_SPECIALIZATIONS[level], used_doctors),
                 (_unused(beds, "bed_id", ALLOWED_BED_TYPES[level], used_beds), "bed_id", ALLOWED_BED_TYPES[level], used_beds)]
        count = min(waiting_now.get(level.lower(), 0), *(rows.count() for rows, *_ in sides))
        if not count:
            continue
        for rows, key, kinds, used in sides:
            last = rows.filter(F.col("k") == count).first()[key]
            used.update({kind: last for kind in kinds if last > used.get(kind, -(2**63))})
        of_level = patients.filter((F.col("level") == level.lower()) & (F.col("k") <= count))
        served.append(of_level.join(sides[0][0], "k").join(sides[1][0], "k").select("patient_id", "doctor_id", "bed_id"))
    nobody = t.spark.createDataFrame([], "patient_id bigint, doctor_id bigint, bed_id bigint")
    return reduce(DataFrame.unionByName, served, nobody)
