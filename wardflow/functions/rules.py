"""The assignment matrix: which doctor specializations and bed types each emergency
level allows.  An unknown or null level allows nothing.

The matrix is tiny and fixed, so it is expressed as column predicates (no join)
or, where a join reads better, as a small literal DataFrame that is safe to
broadcast: its size does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.text import norm

# Allowed doctor specializations per emergency level.
ALLOWED_SPECIALIZATIONS = {
    "Critical": ["ICU", "Emergency", "Surgery", "Cardiology", "Neurology"],
    "High": ["Emergency", "Surgery", "Orthopedics", "Cardiology", "Neurology"],
    "Medium": ["General", "Orthopedics", "Pediatrics", "ENT"],
    "Low": ["General", "Dermatology", "ENT", "Pediatrics"],
}
# Allowed bed types per emergency level.
ALLOWED_BED_TYPES = {
    "Critical": ["ICU"],
    "High": ["Emergency", "ICU"],
    "Medium": ["General", "Emergency"],
    "Low": ["General"],
}


def _allowed(level, value, matrix) -> Column:
    # No name in the matrix has a slash, so a pair is equal only if both its names are.
    pairs = [f"{lvl}/{v}".lower() for lvl, values in matrix.items() for v in values]
    return F.coalesce(F.concat(norm(level), F.lit("/"), norm(value)).isin(pairs), F.lit(False))


def specialization_allowed(level, specialization) -> Column:
    """True when the level allows the specialization (both matched ignoring case and spaces)."""
    return _allowed(level, specialization, ALLOWED_SPECIALIZATIONS)


def bed_type_allowed(level, bed_type) -> Column:
    """True when the level allows the bed type (both matched ignoring case and spaces)."""
    return _allowed(level, bed_type, ALLOWED_BED_TYPES)


def rule_frame(spark: SparkSession, matrix: dict, value_col: str) -> DataFrame:
    """The matrix as (level, <value_col>) rows, both lower-cased: 18 or 7 rows."""
    rows = [(lvl.lower(), v.lower()) for lvl, values in matrix.items() for v in values]
    return spark.createDataFrame(rows, f"level string, {value_col} string")
