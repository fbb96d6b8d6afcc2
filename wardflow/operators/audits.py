"""Integrity audits.

Parquet tables carry no constraints, so every rule the relational schema and the
service enforced on write becomes an audit: a DataFrame of offending rows.  Each
audit scans a table once and explodes the rules a row breaks; grouped audits
(duplicate keys, exclusivity) aggregate map-side before they shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.rules import bed_type_allowed, specialization_allowed
from wardflow.functions.text import (
    ADMISSION_STATUS,
    BED_STATUS,
    DOCTOR_STATUS,
    GENDER,
    NOTIFICATION_TYPE,
    ROLE,
    in_domain,
    is_active,
    is_value,
)
from wardflow.operators.reports import active_per_doctor
from wardflow.sources.schemas import KEYS
from wardflow.sources.tables import Tables


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_text(table: str) -> F.Column:
    return F.col(KEYS[table]).cast("string")


# --------------------------------------------------------------------------- keys

CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key,
        CASE WHEN {k} IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, count(*) AS rows
        FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"""
    for t, k in KEYS.items()
)


def check_primary_keys(t: Tables) -> DataFrame:
    """Key values occurring more than once ('duplicate_key') and null keys ('null_key')."""
    parts = []
    for table, key in KEYS.items():
        counts = t[table].groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            counts.filter(F.col(key).isNull() | (F.col("rows") > 1)).select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("key"),
                F.when(F.col(key).isNull(), "null_key").otherwise("duplicate_key").alias("rule"),
                "rows",
            )
        )
    return _union(parts)


# The seven core references: (table, column, target table, target key).
FOREIGN_KEYS = [
    ("ward", "hospital_id", "hospital", "hospital_id"),
    ("bed", "ward_id", "ward", "ward_id"),
    ("admission", "patient_id", "patient", "patient_id"),
    ("admission", "doctor_id", "doctor", "doctor_id"),
    ("admission", "bed_id", "bed", "bed_id"),
    ("inventory", "hospital_id", "hospital", "hospital_id"),
    ("inventory", "resource_id", "resource_catalog", "resource_id"),
]

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(x.{KEYS[t]} AS VARCHAR) AS key, 'fk_{c}' AS rule FROM {t} x
        WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {tt} y WHERE y.{tk} = x.{c})"""
    for t, c, tt, tk in FOREIGN_KEYS
)


def check_foreign_keys(t: Tables) -> DataFrame:
    """Rows whose non-null reference matches no key of the target table."""
    parts = []
    for table, column, target, target_key in FOREIGN_KEYS:
        keys = t[target].select(F.col(target_key).alias(column)).filter(F.col(column).isNotNull())
        orphans = t[table].filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
        parts.append(
            orphans.select(F.lit(table).alias("table_name"), _key_text(table).alias("key"),
                           F.lit(f"fk_{column}").alias("rule"))
        )
    return _union(parts)


# --------------------------------------------------------------------------- row rules

def row_rules():
    """Per-row rules: table -> [(rule, predicate that is true when the row breaks it)]."""
    return {
        "admission": [("discharge_before_admission", F.col("discharge_date") < F.to_date("admission_date"))],
        "hospital": [("blank_name", F.col("name").rlike(r"(?U)^\s*$"))],
        "inventory": [("negative_quantity", F.col("quantity") < 0), ("negative_threshold", F.col("threshold_level") < 0)],
        "patient": [("age_out_of_range", (F.col("age") < 0) | (F.col("age") > 120))],
        "ward": [("nonpositive_capacity", F.col("capacity") <= 0)],
    }


CHECK_ROW_CONSTRAINTS_SQL = """
SELECT 'admission' AS table_name, CAST(admission_id AS VARCHAR) AS key, 'discharge_before_admission' AS rule
  FROM admission WHERE discharge_date < CAST(admission_date AS DATE)
UNION ALL SELECT 'hospital', CAST(hospital_id AS VARCHAR), 'blank_name' FROM hospital
  WHERE regexp_full_match(name, '[\\s\\x0B\\x{85}\\pZ]*')
UNION ALL SELECT 'inventory', CAST(inventory_id AS VARCHAR), 'negative_quantity' FROM inventory WHERE quantity < 0
UNION ALL SELECT 'inventory', CAST(inventory_id AS VARCHAR), 'negative_threshold' FROM inventory WHERE threshold_level < 0
UNION ALL SELECT 'patient', CAST(patient_id AS VARCHAR), 'age_out_of_range' FROM patient WHERE age < 0 OR age > 120
UNION ALL SELECT 'ward', CAST(ward_id AS VARCHAR), 'nonpositive_capacity' FROM ward WHERE capacity <= 0
"""


def check_row_constraints(t: Tables) -> DataFrame:
    """One row per row and broken per-row rule; a rule whose inputs are null passes."""
    parts = []
    for table, rules in row_rules().items():
        broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in rules])
        parts.append(
            t[table]
            .select(_key_text(table).alias("key"), F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("rule"))
            .select(F.lit(table).alias("table_name"), "key", "rule")
        )
    return _union(parts)


# --------------------------------------------------------------------------- domains

REQUIRED = {
    "hospital": ["name"],
    "ward": ["capacity", "hospital_id"],
    "bed": ["bed_type", "ward_id"],
    "admission": ["admission_date", "patient_id", "doctor_id", "bed_id"],
    "resource_catalog": ["resource_name"],
    "inventory": ["quantity", "threshold_level", "hospital_id", "resource_id"],
    "notification": ["message"],
}
DOMAINS = {
    "admission": [("status", ADMISSION_STATUS)],
    "bed": [("status", BED_STATUS)],
    "doctor": [("availability_status", DOCTOR_STATUS)],
    "patient": [("gender", GENDER)],
    "notification": [("type", NOTIFICATION_TYPE)],
    "users": [("role", ROLE)],
}
# Maximum text lengths in characters.
MAX_LENGTHS = {
    "hospital": [("name", 100), ("location", 100), ("contact_no", 15)],
    "doctor": [("name", 100), ("specialization", 100)],
    "patient": [("name", 100), ("emergency_level", 20)],
    "bed": [("bed_type", 50)],
    "ward": [("ward_type", 50)],
    "resource_catalog": [("resource_name", 100)],
    "notification": [("message", 255)],
    "users": [("username", 50)],
}


def _domain_sql():
    parts = []
    for table, cols in REQUIRED.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, CAST({KEYS[table]} AS VARCHAR) AS key, '{c}' AS column_name,"
                         f" 'null' AS rule FROM {table} WHERE {c} IS NULL")
    for table, cols in DOMAINS.items():
        for c, dom in cols:
            values = ", ".join(f"'{v.lower()}'" for v in dom)
            parts.append(f"SELECT '{table}', CAST({KEYS[table]} AS VARCHAR), '{c}', 'domain' FROM {table}"
                         f" WHERE {c} IS NOT NULL AND lower(trim({c})) NOT IN ({values})")
    for table, cols in MAX_LENGTHS.items():
        for c, n in cols:
            parts.append(f"SELECT '{table}', CAST({KEYS[table]} AS VARCHAR), '{c}', 'length' FROM {table}"
                         f" WHERE length({c}) > {n}")
    return " UNION ALL ".join(parts)


CHECK_DOMAINS_SQL = _domain_sql()


def check_domains(t: Tables) -> DataFrame:
    """Nulls in required columns, values outside their enumeration, over-long text."""
    parts = []
    tables = set(REQUIRED) | set(DOMAINS) | set(MAX_LENGTHS)
    for table in sorted(tables):
        checks = []
        for c in REQUIRED.get(table, []):
            checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("null").alias("rule"))))
        for c, dom in DOMAINS.get(table, []):
            bad = F.col(c).isNotNull() & ~in_domain(c, dom)
            checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit("domain").alias("rule"))))
        for c, n in MAX_LENGTHS.get(table, []):
            bad = F.coalesce(F.length(c) > n, F.lit(False))
            checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("rule"))))
        parts.append(
            t[table]
            .select(_key_text(table).alias("key"), F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("f"))
            .select(F.lit(table).alias("table_name"), "key", "f.column_name", "f.rule")
        )
    return _union(parts)


# --------------------------------------------------------------------------- application rules

CHECK_EXCLUSIVITY_SQL = """
SELECT 'bed' AS table_name, CAST(bed_id AS VARCHAR) AS key, 'multiple_active' AS rule, count(*) AS rows
  FROM admission WHERE lower(trim(status)) = 'active' GROUP BY bed_id HAVING count(*) >= 2
UNION ALL SELECT 'patient', CAST(patient_id AS VARCHAR), 'multiple_active', count(*)
  FROM admission WHERE lower(trim(status)) = 'active' GROUP BY patient_id HAVING count(*) >= 2
UNION ALL SELECT 'inventory', CAST(hospital_id AS VARCHAR) || ':' || CAST(resource_id AS VARCHAR),
  'duplicate_stock_row', count(*) FROM inventory GROUP BY hospital_id, resource_id HAVING count(*) >= 2
"""


def check_exclusivity(t: Tables) -> DataFrame:
    """Beds or patients with several Active admissions; repeated (hospital, resource) stock rows."""
    active = t.admission.filter(is_active("status"))
    parts = []
    for entity, key in (("bed", "bed_id"), ("patient", "patient_id")):
        parts.append(
            active.groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") >= 2)
            .select(F.lit(entity).alias("table_name"), F.col(key).cast("string").alias("key"),
                    F.lit("multiple_active").alias("rule"), "rows")
        )
    parts.append(
        t.inventory.groupBy("hospital_id", "resource_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") >= 2)
        .select(
            F.lit("inventory").alias("table_name"),
            F.concat(F.col("hospital_id").cast("string"), F.lit(":"), F.col("resource_id").cast("string")).alias("key"),
            F.lit("duplicate_stock_row").alias("rule"),
            "rows",
        )
    )
    return _union(parts)


def _matrix_sql(kind: str) -> str:
    from wardflow.functions.rules import ALLOWED_BED_TYPES, ALLOWED_SPECIALIZATIONS

    matrix = ALLOWED_SPECIALIZATIONS if kind == "spec" else ALLOWED_BED_TYPES
    return ", ".join(f"('{lvl.lower()}', '{v.lower()}')" for lvl, vs in matrix.items() for v in vs)


CHECK_ASSIGNMENTS_SQL = f"""
WITH sp(level, v) AS (VALUES {_matrix_sql('spec')}), bt(level, v) AS (VALUES {_matrix_sql('bed')}),
j AS (SELECT a.admission_id, lower(trim(p.emergency_level)) AS lvl, lower(trim(d.specialization)) AS spec,
             lower(trim(b.bed_type)) AS btype
      FROM admission a JOIN patient p ON a.patient_id = p.patient_id
      JOIN doctor d ON a.doctor_id = d.doctor_id JOIN bed b ON a.bed_id = b.bed_id)
SELECT admission_id, 'specialization_not_allowed' AS rule FROM j
  WHERE NOT EXISTS (SELECT 1 FROM sp WHERE sp.level = j.lvl AND sp.v = j.spec)
UNION ALL SELECT admission_id, 'bed_type_not_allowed' FROM j
  WHERE NOT EXISTS (SELECT 1 FROM bt WHERE bt.level = j.lvl AND bt.v = j.btype)
"""


def check_assignments(t: Tables) -> DataFrame:
    """Stored admissions whose doctor specialization or bed type the matrix forbids."""
    j = (
        t.admission.select("admission_id", "patient_id", "doctor_id", "bed_id")
        .join(t.patient.select("patient_id", "emergency_level"), "patient_id")
        .join(t.doctor.select("doctor_id", "specialization"), "doctor_id")
        .join(t.bed.select("bed_id", "bed_type"), "bed_id")
    )
    broken = F.array(
        F.when(~specialization_allowed("emergency_level", "specialization"), F.lit("specialization_not_allowed")),
        F.when(~bed_type_allowed("emergency_level", "bed_type"), F.lit("bed_type_not_allowed")),
    )
    return j.select("admission_id", F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("rule"))


CHECK_STATUS_DRIFT_SQL = """
WITH ab AS (SELECT bed_id, count(*) AS n FROM admission WHERE lower(trim(status)) = 'active' GROUP BY bed_id),
ad AS (SELECT doctor_id, count(*) AS n FROM admission WHERE lower(trim(status)) = 'active' GROUP BY doctor_id),
b AS (SELECT b.bed_id, b.status, coalesce(ab.n, 0) AS n FROM bed b LEFT JOIN ab ON b.bed_id = ab.bed_id),
d AS (SELECT d.doctor_id, d.availability_status AS s, coalesce(ad.n, 0) AS n
      FROM doctor d LEFT JOIN ad ON d.doctor_id = ad.doctor_id)
SELECT 'bed' AS entity, bed_id AS id, 'not_occupied' AS rule, n::BIGINT AS active FROM b
  WHERE n > 0 AND coalesce(lower(trim(status)) <> 'occupied', true)
UNION ALL SELECT 'bed', bed_id, 'occupied_without_admission', n::BIGINT FROM b
  WHERE n = 0 AND lower(trim(status)) = 'occupied'
UNION ALL SELECT 'doctor', doctor_id, 'available_with_patients', n::BIGINT FROM d
  WHERE n > 0 AND lower(trim(s)) = 'available'
UNION ALL SELECT 'doctor', doctor_id, 'busy_without_patients', n::BIGINT FROM d
  WHERE n = 0 AND lower(trim(s)) = 'busy'
"""


def check_status_drift(t: Tables) -> DataFrame:
    """Bed and doctor statuses that disagree with the Active admissions."""
    active = t.admission.filter(is_active("status"))
    per_bed = active.groupBy("bed_id").agg(F.count(F.lit(1)).alias("active"))
    per_doc = active_per_doctor(t.admission)
    beds = t.bed.select("bed_id", "status").join(per_bed, "bed_id", "left").withColumn(
        "active", F.coalesce("active", F.lit(0)).cast("long")
    )
    occupied = is_value("status", "Occupied")
    bed_rule = F.when((F.col("active") > 0) & ~occupied, "not_occupied").when(
        (F.col("active") == 0) & occupied, "occupied_without_admission"
    )
    docs = t.doctor.select("doctor_id", "availability_status").join(per_doc, "doctor_id", "left").withColumn(
        "active", F.coalesce("active", F.lit(0)).cast("long")
    )
    doc_rule = F.when(
        (F.col("active") > 0) & is_value("availability_status", "Available"), "available_with_patients"
    ).when((F.col("active") == 0) & is_value("availability_status", "Busy"), "busy_without_patients")
    return (
        beds.select(F.lit("bed").alias("entity"), F.col("bed_id").alias("id"), bed_rule.alias("rule"), "active")
        .unionByName(
            docs.select(F.lit("doctor").alias("entity"), F.col("doctor_id").alias("id"), doc_rule.alias("rule"), "active")
        )
        .filter(F.col("rule").isNotNull())
    )


# --------------------------------------------------------------------------- nightly summary

AUDITS = {
    "check_primary_keys": check_primary_keys,
    "check_foreign_keys": check_foreign_keys,
    "check_row_constraints": check_row_constraints,
    "check_domains": check_domains,
    "check_exclusivity": check_exclusivity,
    "check_assignments": check_assignments,
    "check_status_drift": check_status_drift,
}


def audit_details(t: Tables) -> dict[str, DataFrame]:
    """Every audit's detail rows, by audit name."""
    return {name: fn(t) for name, fn in AUDITS.items()}


def summarise_audits(details: dict[str, DataFrame]) -> DataFrame:
    """audit, table_name, rule, violations over the detail rows of each audit."""
    parts = []
    for name, df in details.items():
        if name == "check_assignments":
            table = F.lit("admission")
        elif name == "check_status_drift":
            table = F.col("entity")
        else:
            table = F.col("table_name")
        parts.append(
            df.select(F.lit(name).alias("audit"), table.alias("table_name"), "rule")
            .groupBy("audit", "table_name", "rule")
            .agg(F.count(F.lit(1)).alias("violations"))
        )
    return _union(parts)


def integrity_report(t: Tables) -> DataFrame:
    """All seven audits summarised per audit, table and rule."""
    return summarise_audits(audit_details(t))


def _summary_sql():
    sources = {
        "check_primary_keys": (CHECK_PRIMARY_KEYS_SQL, "table_name"),
        "check_foreign_keys": (CHECK_FOREIGN_KEYS_SQL, "table_name"),
        "check_row_constraints": (CHECK_ROW_CONSTRAINTS_SQL, "table_name"),
        "check_domains": (CHECK_DOMAINS_SQL, "table_name"),
        "check_exclusivity": (CHECK_EXCLUSIVITY_SQL, "table_name"),
        "check_assignments": (CHECK_ASSIGNMENTS_SQL, "'admission'"),
        "check_status_drift": (CHECK_STATUS_DRIFT_SQL, "entity"),
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS audit, {table} AS table_name, rule, count(*)::BIGINT AS violations"
        f" FROM ({sql}) GROUP BY ALL"
        for name, (sql, table) in sources.items()
    )


INTEGRITY_REPORT_SQL = _summary_sql()
