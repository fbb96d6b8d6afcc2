"""Domain matching for text typed by people and devices.

Statuses, levels and roles arrive with mixed case and stray spaces.  They are
compared after trimming surrounding spaces and lower-casing; anything else,
null included, matches no domain value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

# Enumerated domains, each in its declared (ordinal) order.
ADMISSION_STATUS = ["Active", "Discharged", "Transferred"]
BED_STATUS = ["Available", "Occupied", "Maintenance"]
DOCTOR_STATUS = ["Available", "Busy", "On Leave", "Fatigued"]
GENDER = ["Male", "Female", "Other"]
NOTIFICATION_TYPE = ["Info", "Warning", "Critical"]
ROLE = ["admin", "doctor"]
# Emergency levels from most to least severe; anything else ranks after them.
LEVELS = ["Critical", "High", "Medium", "Low"]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c) -> Column:
    """Lower-cased text with surrounding spaces removed."""
    return F.lower(F.trim(col_of(c)))


def is_value(c, value: str) -> Column:
    """True when the text equals `value` ignoring case and surrounding spaces; null is false."""
    return F.coalesce(norm(c) == value.lower(), F.lit(False))


def in_domain(c, domain) -> Column:
    """True when the text is one of `domain` ignoring case and surrounding spaces."""
    return F.coalesce(norm(c).isin([v.lower() for v in domain]), F.lit(False))


def canonical(c, domain) -> Column:
    """The domain spelling of the text, or null when it matches no value."""
    n = norm(c)
    out = F.lit(None).cast("string")
    for v in reversed(domain):
        out = F.when(n == v.lower(), F.lit(v)).otherwise(out)
    return out


def rank_in(c, domain, other: int) -> Column:
    """1-based position of the text in `domain`; `other` for null or unknown text."""
    n = norm(c)
    out = F.lit(other)
    for i, v in reversed(list(enumerate(domain, start=1))):
        out = F.when(n == v.lower(), F.lit(i)).otherwise(out)
    return out


def severity_rank(c) -> Column:
    """Critical 1, High 2, Medium 3, Low 4, anything else or null 5."""
    return rank_in(c, LEVELS, 5)


def bed_status_rank(c) -> Column:
    """Available 1, Occupied 2, Maintenance 3; unknown or null 0 (sorts first)."""
    return rank_in(c, BED_STATUS, 0)


def is_active(c="status") -> Column:
    return is_value(c, "Active")


def written(c, kind: DataType) -> Column:
    """A value as text: integers in decimal, dates as YYYY-MM-DD, timestamps with six digits after the second."""
    text = col_of(c).cast("string")
    if kind != TimestampNTZType():
        return text
    return F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
