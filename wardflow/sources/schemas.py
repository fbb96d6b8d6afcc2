"""Declared schemas of the snapshot tables and the two feeds.

Every table is read with one of these schemas; nothing is inferred.  Keys are
64-bit, amounts and ages 32-bit, times are timestamps without time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HOSPITAL = _schema(
    ("hospital_id", LongType()), ("name", StringType()), ("location", StringType()), ("contact_no", StringType())
)
WARD = _schema(
    ("ward_id", LongType()), ("ward_type", StringType()), ("capacity", IntegerType()), ("hospital_id", LongType())
)
BED = _schema(("bed_id", LongType()), ("bed_type", StringType()), ("status", StringType()), ("ward_id", LongType()))
DOCTOR = _schema(
    ("doctor_id", LongType()),
    ("name", StringType()),
    ("specialization", StringType()),
    ("availability_status", StringType()),
    ("fatigued_until", TimestampNTZType()),
)
PATIENT = _schema(
    ("patient_id", LongType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("gender", StringType()),
    ("emergency_level", StringType()),
)
ADMISSION = _schema(
    ("admission_id", LongType()),
    ("admission_date", TimestampNTZType()),
    ("discharge_date", DateType()),
    ("status", StringType()),
    ("patient_id", LongType()),
    ("doctor_id", LongType()),
    ("bed_id", LongType()),
)
RESOURCE_CATALOG = _schema(("resource_id", LongType()), ("resource_name", StringType()))
INVENTORY = _schema(
    ("inventory_id", LongType()),
    ("quantity", IntegerType()),
    ("threshold_level", IntegerType()),
    ("hospital_id", LongType()),
    ("resource_id", LongType()),
)
NOTIFICATION = _schema(
    ("notification_id", LongType()),
    ("message", StringType()),
    ("type", StringType()),
    ("is_read", BooleanType()),
    ("created_at", TimestampNTZType()),
)
USERS = _schema(
    ("username", StringType()), ("created_at", TimestampNTZType()), ("role", StringType()), ("doctor_id", LongType())
)
STOCK_MOVEMENT = _schema(
    ("seq", LongType()),
    ("ts", TimestampNTZType()),
    ("inventory_id", LongType()),
    ("action", StringType()),
    ("amount", IntegerType()),
    ("role", StringType()),
    ("username", StringType()),
)
API_REQUEST = _schema(
    ("seq", LongType()),
    ("ts", TimestampNTZType()),
    ("method", StringType()),
    ("path", StringType()),
    ("username", StringType()),
    ("body", StringType()),
)

# The ten state tables of a snapshot, then the two feeds.
STATE_TABLES = {
    "hospital": HOSPITAL,
    "ward": WARD,
    "bed": BED,
    "doctor": DOCTOR,
    "patient": PATIENT,
    "admission": ADMISSION,
    "resource_catalog": RESOURCE_CATALOG,
    "inventory": INVENTORY,
    "notification": NOTIFICATION,
    "users": USERS,
}
FEEDS = {"stock_movement": STOCK_MOVEMENT, "api_request": API_REQUEST}
ALL_TABLES = {**STATE_TABLES, **FEEDS}

# First column of each state table: its key.
KEYS = {name: schema.fields[0].name for name, schema in STATE_TABLES.items()}
