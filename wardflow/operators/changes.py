"""Validated bulk changes.

Each service write becomes a bulk operator over a table of commands that carry a
unique `seq` (arrival order) and a `ts`.  The result equals applying the commands
one at a time in seq order: checks run in the listed order, the first failure is
the reason, and only accepted commands change state.

Where the only state a command can change is "this key is now taken" (a new
patient id, a new bed id, a removed bed), the sequential result has a closed form:
per key, the winner is the earliest command that passes every check that does
not depend on earlier commands, and every later command on that key sees the key
taken.  That is one grouped aggregate per key, so the work spreads over the keys
instead of running as a fold.  Operators return (changed tables, outcomes) with
outcomes as (seq, accepted, reason).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.sequence import number_rows
from wardflow.functions.text import (
    BED_STATUS,
    DOCTOR_STATUS,
    GENDER,
    canonical,
    in_domain,
    is_value,
)
from wardflow.sources.schemas import BED, DOCTOR, PATIENT
from wardflow.sources.tables import Tables

# Bed types that may be created; Emergency beds cannot be added through the service.
CREATABLE_BED_TYPES = ["General", "ICU", "Private", "Semi-Private"]


def _flag_in(df: DataFrame, keys: DataFrame, left_col: str, right_col: str, flag: str) -> DataFrame:
    """df plus boolean `flag`: whether df[left_col] occurs among keys[right_col]."""
    present = keys.select(F.col(right_col).alias(left_col)).filter(F.col(left_col).isNotNull()).distinct()
    present = present.withColumn(flag, F.lit(True))
    return df.join(present, left_col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _winner(df: DataFrame, key: str, eligible, name: str = "winner") -> DataFrame:
    """df plus `name`: per key, the smallest seq among rows where `eligible` holds."""
    w = df.filter(eligible).groupBy(key).agg(F.min("seq").alias(name))
    return df.join(w, key, "left")


def _outcome(df: DataFrame, reason) -> DataFrame:
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def outcomes(df: DataFrame) -> DataFrame:
    return df.select("seq", "accepted", "reason")


# --------------------------------------------------------------------------- patients

def register_patients(t: Tables, commands: DataFrame):
    """Insert new patients: duplicate id, then age 0..120, then gender.

    commands: seq, valid, patient_id, name, age, gender, emergency_level.
    Returns ({"patient": new table}, outcomes).
    """
    c = _flag_in(commands, t.patient, "patient_id", "patient_id", "in_table")
    age_ok = F.coalesce(F.col("age").between(0, 120), F.lit(False))
    gender_ok = in_domain("gender", GENDER)
    c = _winner(c, "patient_id", F.col("valid") & ~F.col("in_table") & age_ok & gender_ok)
    reason = (
        F.when(~F.col("valid"), "malformed")
        .when(F.col("in_table") | (F.col("winner").isNotNull() & (F.col("seq") > F.col("winner"))), "duplicate_id")
        .when(~age_ok, "bad_age")
        .when(~gender_ok, "bad_gender")
    )
    c = _outcome(c, reason)
    new = c.filter("accepted").select(
        "patient_id", "name", "age", canonical("gender", GENDER).alias("gender"), "emergency_level"
    )
    patient = t.patient.unionByName(new.select(*PATIENT.fieldNames()))
    return {"patient": patient}, outcomes(c)


# --------------------------------------------------------------------------- beds

def add_beds(t: Tables, commands: DataFrame):
    """Insert beds as Available: bed type, then duplicate id, then missing ward.

    commands: seq, valid, bed_id, ward_id, bed_type.
    """
    c = _flag_in(commands, t.bed, "bed_id", "bed_id", "in_table")
    c = _flag_in(c, t.ward, "ward_id", "ward_id", "ward_ok")
    type_ok = in_domain("bed_type", CREATABLE_BED_TYPES)
    c = _winner(c, "bed_id", F.col("valid") & type_ok & ~F.col("in_table") & F.col("ward_ok"))
    reason = (
        F.when(~F.col("valid"), "malformed")
        .when(~type_ok, "bad_bed_type")
        .when(F.col("in_table") | (F.col("winner").isNotNull() & (F.col("seq") > F.col("winner"))), "duplicate_id")
        .when(~F.col("ward_ok"), "ward_missing")
    )
    c = _outcome(c, reason)
    new = c.filter("accepted").select(
        "bed_id", canonical("bed_type", CREATABLE_BED_TYPES).alias("bed_type"), F.lit("Available").alias("status"), "ward_id"
    )
    return {"bed": t.bed.unionByName(new.select(*BED.fieldNames()))}, outcomes(c)


def remove_beds(t: Tables, commands: DataFrame):
    """Delete beds: missing (or already removed), then Occupied, then referenced by
    any admission.

    commands: seq, valid, target_id (the bed).
    """
    c = commands.withColumnRenamed("target_id", "bed_id")
    occupied = t.bed.filter(is_value("status", "Occupied"))
    c = _flag_in(c, t.bed, "bed_id", "bed_id", "exists")
    c = _flag_in(c, occupied, "bed_id", "bed_id", "occupied")
    c = _flag_in(c, t.admission, "bed_id", "bed_id", "referenced")
    c = _winner(c, "bed_id", F.col("valid") & F.col("exists") & ~F.col("occupied") & ~F.col("referenced"))
    reason = (
        F.when(~F.col("valid"), "malformed")
        .when(~F.col("exists") | (F.col("winner").isNotNull() & (F.col("seq") > F.col("winner"))), "bed_missing")
        .when(F.col("occupied"), "bed_occupied")
        .when(F.col("referenced"), "bed_referenced")
    )
    c = _outcome(c, reason)
    removed = c.filter("accepted").select("bed_id")
    return {"bed": t.bed.join(removed, "bed_id", "left_anti")}, outcomes(c)


def set_bed_status(t: Tables, commands: DataFrame):
    """Overwrite bed statuses: unknown status, then missing bed.  The accepted
    command with the highest seq decides a bed's final status.

    commands: seq, valid, target_id (the bed), status.
    """
    c = commands.withColumnRenamed("target_id", "bed_id").withColumnRenamed("status", "new_status")
    c = _flag_in(c, t.bed, "bed_id", "bed_id", "exists")
    status_ok = in_domain("new_status", BED_STATUS)
    reason = F.when(~F.col("valid"), "malformed").when(~status_ok, "bad_status").when(~F.col("exists"), "bed_missing")
    c = _outcome(c, reason)
    final = (
        c.filter("accepted")
        .groupBy("bed_id")
        .agg(F.max_by(canonical("new_status", BED_STATUS), F.col("seq")).alias("new_status"))
    )
    bed = t.bed.join(final, "bed_id", "left").select(
        "bed_id", "bed_type", F.coalesce("new_status", "status").alias("status"), "ward_id"
    )
    return {"bed": bed}, outcomes(c)


# --------------------------------------------------------------------------- doctors

def rest_period():
    """The rest a fatigued doctor must take: 8 hours."""
    return F.expr("INTERVAL 8 HOURS")


def set_doctor_status(t: Tables, commands: DataFrame):
    """Apply availability changes; a Fatigued doctor rejects any other status until
    rested (fatigued_until null or after the command's ts).

    Fatigued is always accepted and (re)starts the rest at ts + 8 hours.  So per
    doctor the commands split into segments, each opened by a Fatigued command
    (or by the stored state); within a segment a command is refused while its ts
    is before the segment's deadline and no earlier command of the segment was
    accepted at or after the deadline.  That is a running maximum per doctor, a
    window over the doctor's own commands, with no per-row fold.

    commands: seq, ts, valid, target_id (the doctor), availability_status.
    """
    c = commands.withColumnRenamed("target_id", "doctor_id").withColumnRenamed("availability_status", "target")
    stored = t.doctor.select(
        "doctor_id",
        is_value("availability_status", "Fatigued").alias("stored_fatigued"),
        F.col("fatigued_until").alias("stored_until"),
    )
    c = c.join(stored.withColumn("exists", F.lit(True)), "doctor_id", "left").withColumn(
        "exists", F.coalesce("exists", F.lit(False))
    )
    status_ok = in_domain("target", DOCTOR_STATUS)
    c = c.withColumn("static_ok", F.col("valid") & status_ok & F.col("exists"))
    c = c.withColumn("is_f", F.col("static_ok") & is_value("target", "Fatigued"))
    by_doctor = Window.partitionBy("doctor_id").orderBy("seq")
    upto = by_doctor.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = c.withColumn("segment", F.sum(F.col("is_f").cast("int")).over(upto))
    # Segment 0 is the stored state; a later segment starts at its Fatigued command.
    c = c.withColumn(
        "seg_fatigued",
        F.when(F.col("segment") == 0, F.coalesce("stored_fatigued", F.lit(False))).otherwise(F.lit(True)),
    )
    first_ts = F.first(F.when(F.col("is_f"), F.col("ts")), ignorenulls=True).over(
        Window.partitionBy("doctor_id", "segment").orderBy("seq")
    )
    c = c.withColumn(
        "deadline",
        F.when(F.col("segment") == 0, F.col("stored_until")).otherwise(first_ts + rest_period()),
    )
    released_by = F.max(F.when(F.col("static_ok") & ~F.col("is_f"), F.col("ts"))).over(
        Window.partitionBy("doctor_id", "segment").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    )
    c = c.withColumn("released_ts", released_by)
    still_resting = F.col("deadline").isNull() | (F.col("deadline") > F.col("ts"))
    released = F.col("deadline").isNotNull() & F.coalesce(F.col("released_ts") >= F.col("deadline"), F.lit(False))
    fatigued_now = F.col("seg_fatigued") & still_resting & ~released
    reason = (
        F.when(~F.col("valid"), "malformed")
        .when(~status_ok, "bad_status")
        .when(~F.col("exists"), "doctor_missing")
        .when(fatigued_now & ~is_value("target", "Fatigued"), "doctor_fatigued")
    )
    c = _outcome(c, reason)
    last = (
        c.filter("accepted")
        .groupBy("doctor_id")
        .agg(
            F.max_by(
                F.struct(
                    canonical("target", DOCTOR_STATUS).alias("s"),
                    F.when(is_value("target", "Fatigued"), F.col("ts") + rest_period()).alias("u"),
                ),
                F.col("seq"),
            ).alias("last")
        )
    )
    doctor = t.doctor.join(last, "doctor_id", "left").select(
        "doctor_id",
        "name",
        "specialization",
        F.when(F.col("last").isNotNull(), F.col("last.s")).otherwise(F.col("availability_status")).alias(
            "availability_status"
        ),
        F.when(F.col("last").isNotNull(), F.col("last.u")).otherwise(F.col("fatigued_until")).alias("fatigued_until"),
    )
    return {"doctor": doctor.select(*DOCTOR.fieldNames())}, outcomes(c)


# --------------------------------------------------------------------------- stock rows

def fold_name(c: str):
    """A resource name compared ignoring case and accents, but not spaces."""
    return F.collate(F.col(c), "UNICODE_CI_AI")


def register_inventory(t: Tables, commands: DataFrame):
    """Register stock rows, finding the resource by name ignoring case and accents
    (not spaces) or creating it.

    New resources are numbered after the largest resource_id in order of the
    first command naming them, and stay even when the command is then refused.
    Checks: already tracked (stored, or registered by an earlier command), missing
    hospital, negative amounts.  Accepted rows are numbered after the largest
    inventory_id in seq order.

    commands: seq, valid, resource_name, hospital_id, quantity, threshold_level.
    Returns ({"resource_catalog", "inventory"}, outcomes with resource_id and inventory_id).
    """
    catalog = t.resource_catalog
    found = catalog.groupBy(fold_name("resource_name").alias("k")).agg(F.min("resource_id").alias("found_id"))
    c = commands.withColumn("k", F.when(F.col("valid"), fold_name("resource_name")))
    c = c.join(found, "k", "left")
    # Names no stored resource matches: one new resource per folded name, numbered
    # in order of the first command that names it.
    firsts = (
        c.filter(F.col("valid") & F.col("found_id").isNull())
        .groupBy("k")
        .agg(F.min_by("resource_name", "seq").alias("resource_name"), F.min("seq").alias("first_seq"))
    )
    top_res = catalog.agg(F.coalesce(F.max("resource_id"), F.lit(0)).alias("top"))
    created = number_rows(firsts, ["first_seq"], name="n").crossJoin(top_res).select(
        "k", "resource_name", (F.col("top") + F.col("n")).alias("created_id")
    )
    c = c.join(created.select("k", "created_id"), "k", "left").withColumn(
        "resource_id", F.coalesce("found_id", "created_id")
    )
    tracked = t.inventory.select("hospital_id", "resource_id").distinct().withColumn("tracked", F.lit(True))
    c = c.join(tracked, ["hospital_id", "resource_id"], "left").withColumn("tracked", F.coalesce("tracked", F.lit(False)))
    c = _flag_in(c, t.hospital, "hospital_id", "hospital_id", "hospital_ok")
    amounts_ok = F.coalesce((F.col("quantity") >= 0) & (F.col("threshold_level") >= 0), F.lit(False))
    c = c.withColumn("pair", F.struct("hospital_id", "resource_id"))
    c = _winner(c, "pair", F.col("valid") & ~F.col("tracked") & F.col("hospital_ok") & amounts_ok)
    reason = (
        F.when(~F.col("valid"), "malformed")
        .when(F.col("tracked") | (F.col("winner").isNotNull() & (F.col("seq") > F.col("winner"))), "already_tracked")
        .when(~F.col("hospital_ok"), "hospital_missing")
        .when(~amounts_ok, "bad_amount")
    )
    c = _outcome(c, reason)
    top_inv = t.inventory.agg(F.coalesce(F.max("inventory_id"), F.lit(0)).alias("top"))
    accepted = number_rows(c.filter("accepted").select("seq", "quantity", "threshold_level", "hospital_id",
                                                       "resource_id"), ["seq"], name="n")
    accepted = accepted.crossJoin(top_inv).withColumn("inventory_id", F.col("top") + F.col("n"))
    out = c.join(accepted.select("seq", "inventory_id"), "seq", "left").select(
        "seq", "accepted", "reason", "resource_id", "inventory_id"
    )
    inventory = t.inventory.unionByName(
        accepted.select("inventory_id", "quantity", "threshold_level", "hospital_id", "resource_id")
    )
    resource = catalog.unionByName(created.select(F.col("created_id").alias("resource_id"), "resource_name"))
    return {"resource_catalog": resource, "inventory": inventory}, out


# --------------------------------------------------------------------------- notifications

def mark_notifications_read(t: Tables, commands: DataFrame):
    """Set is_read for notifications some valid request targets; unknown ids are ignored.

    commands: seq, valid, target_id (the notification).  Order and repeats do not matter.
    """
    targets = commands.filter("valid").select(F.col("target_id").alias("notification_id")).distinct()
    flagged = _flag_in(t.notification, targets, "notification_id", "notification_id", "hit")
    notification = flagged.select(
        "notification_id", "message", "type",
        F.when(F.col("hit"), F.lit(True)).otherwise(F.col("is_read")).alias("is_read"), "created_at",
    )
    return {"notification": notification}, notification.select("notification_id", "is_read")


# --------------------------------------------------------------------------- accounts

def provision_accounts(t: Tables) -> DataFrame:
    """Accounts to create: admin1..admin10 and one per doctor ('dr' + name without
    'Dr. ' and spaces, lower-cased, + doctor_id), minus usernames already taken.
    No credentials are produced.  Columns: username, role, doctor_id."""
    spark = t.spark
    admins = spark.range(1, 11).select(
        F.concat(F.lit("admin"), F.col("id").cast("string")).alias("username"),
        F.lit("Admin").alias("role"),
        F.lit(None).cast("bigint").alias("doctor_id"),
        F.lit(0).alias("grp"),
        F.col("id").alias("pos"),
    )
    name = F.coalesce(F.col("name"), F.lit("none"))
    handle = F.lower(F.replace(F.replace(name, F.lit("Dr. "), F.lit("")), F.lit(" "), F.lit("")))
    doctors = t.doctor.select(
        F.concat(F.lit("dr"), handle, F.col("doctor_id").cast("string")).alias("username"),
        F.lit("Doctor").alias("role"),
        "doctor_id",
        F.lit(1).alias("grp"),
        F.col("doctor_id").alias("pos"),
    )
    cands = admins.unionByName(doctors).join(t.users.select("username"), "username", "left_anti")
    first = Window.partitionBy("username").orderBy("grp", "pos")
    return cands.withColumn("r", F.row_number().over(first)).filter("r = 1").select("username", "role", "doctor_id")


def append_accounts(t: Tables, new_accounts: DataFrame, created_at) -> DataFrame:
    """The users table with the new accounts appended at `created_at`."""
    return t.users.unionByName(
        new_accounts.select("username", F.lit(created_at).cast("timestamp_ntz").alias("created_at"), "role", "doctor_id")
    )


# --------------------------------------------------------------------------- hospitals and census

def consolidate_hospitals(t: Tables, keep_id: int | None = None):
    """Point every ward and stock row at one hospital (default the smallest id) and
    drop all other hospitals.  Stock rows are not merged."""
    keep = (
        t.hospital.agg(F.min("hospital_id").alias("keep"))
        if keep_id is None
        else t.spark.range(1).select(F.lit(keep_id).cast("bigint").alias("keep"))
    )
    ward = t.ward.crossJoin(keep).withColumn("hospital_id", F.col("keep")).drop("keep")
    inventory = t.inventory.crossJoin(keep).withColumn("hospital_id", F.col("keep")).drop("keep")
    hospital = t.hospital.join(keep, t.hospital["hospital_id"] == keep["keep"], "left_semi")
    rows = ward.select(F.lit("ward").alias("table_name"), F.col("ward_id").alias("row_id"), "hospital_id").unionByName(
        inventory.select(F.lit("inventory").alias("table_name"), F.col("inventory_id").alias("row_id"), "hospital_id")
    )
    return {"hospital": hospital, "ward": ward, "inventory": inventory}, rows


def reset_census(t: Tables):
    """Empty admissions and patients; every bed and doctor Available, fatigue cleared."""
    bed = t.bed.withColumn("status", F.lit("Available"))
    doctor = t.doctor.withColumns(
        {"availability_status": F.lit("Available"), "fatigued_until": F.lit(None).cast("timestamp_ntz")}
    )
    admission = t.admission.limit(0)
    patient = t.patient.limit(0)
    rows = bed.select(
        F.lit("bed").alias("entity"), F.col("bed_id").alias("id"), "status",
        F.lit(None).cast("timestamp_ntz").alias("fatigued_until"),
    ).unionByName(
        doctor.select(F.lit("doctor").alias("entity"), F.col("doctor_id").alias("id"),
                      F.col("availability_status").alias("status"), "fatigued_until")
    )
    return {"bed": bed, "doctor": doctor, "admission": admission, "patient": patient}, rows


def purge_records(t: Tables, admission_ids: DataFrame, bed_ids: DataFrame, patient_ids: DataFrame):
    """Delete admissions, then beds, then patients by key lists.

    A bed or patient still referenced by a remaining admission is refused; no
    trigger fires on delete.  Returns (tables, outcomes) with outcomes as
    (table_name, key, deleted, reason).
    """
    a_keys = admission_ids.select(F.col(admission_ids.columns[0]).alias("admission_id")).distinct()
    b_keys = bed_ids.select(F.col(bed_ids.columns[0]).alias("bed_id")).distinct()
    p_keys = patient_ids.select(F.col(patient_ids.columns[0]).alias("patient_id")).distinct()
    a_out = _flag_in(a_keys, t.admission, "admission_id", "admission_id", "exists")
    admission = t.admission.join(a_keys, "admission_id", "left_anti")
    b_out = _flag_in(_flag_in(b_keys, t.bed, "bed_id", "bed_id", "exists"), admission, "bed_id", "bed_id", "ref")
    p_out = _flag_in(_flag_in(p_keys, t.patient, "patient_id", "patient_id", "exists"), admission, "patient_id",
                     "patient_id", "ref")
    b_del = b_out.filter(F.col("exists") & ~F.col("ref")).select("bed_id")
    p_del = p_out.filter(F.col("exists") & ~F.col("ref")).select("patient_id")
    bed = t.bed.join(b_del, "bed_id", "left_anti")
    patient = t.patient.join(p_del, "patient_id", "left_anti")

    def rows(df, table, key, with_ref):
        reason = F.when(~F.col("exists"), "missing")
        if with_ref:
            reason = reason.when(F.col("ref"), "still_referenced")
        return df.select(
            F.lit(table).alias("table_name"), F.col(key).alias("key"), reason.isNull().alias("deleted"),
            reason.alias("reason"),
        )

    out = rows(a_out, "admission", "admission_id", False).unionByName(rows(b_out, "bed", "bed_id", True)).unionByName(
        rows(p_out, "patient", "patient_id", True)
    )
    return {"admission": admission, "bed": bed, "patient": patient}, out


RESET_CENSUS_SQL = """
SELECT 'bed' AS entity, bed_id AS id, 'Available' AS status, CAST(NULL AS TIMESTAMP) AS fatigued_until FROM bed
UNION ALL SELECT 'doctor', doctor_id, 'Available', CAST(NULL AS TIMESTAMP) FROM doctor
"""

CONSOLIDATE_HOSPITALS_SQL = """
SELECT 'ward' AS table_name, ward_id AS row_id, (SELECT min(hospital_id) FROM hospital) AS hospital_id FROM ward
UNION ALL SELECT 'inventory', inventory_id, (SELECT min(hospital_id) FROM hospital) FROM inventory
"""

PROVISION_ACCOUNTS_SQL = """
WITH c AS (
  SELECT 'admin' || CAST(i AS VARCHAR) AS username, 'Admin' AS role, CAST(NULL AS BIGINT) AS doctor_id,
         0 AS grp, i AS pos FROM range(1, 11) t(i)
  UNION ALL
  SELECT 'dr' || lower(replace(replace(coalesce(name, 'none'), 'Dr. ', ''), ' ', '')) || CAST(doctor_id AS VARCHAR),
         'Doctor', doctor_id, 1, doctor_id FROM doctor
), f AS (SELECT * FROM c WHERE username NOT IN (SELECT username FROM users))
SELECT username, role, doctor_id FROM (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY grp, pos) AS rn FROM f) WHERE rn = 1
"""
