"""The service request log as typed command tables.

Each logged write request is classified by method and path into a command kind,
its JSON body is parsed once into a VARIANT, and every field the route declares
is type-checked: key, age and amount fields must be JSON integers or strings of
decimal digits, the others JSON strings, and none may be missing or null.
Requests that fail go to a quarantine with the reason; the rest become one
typed DataFrame per kind.  Repeated deliveries of a request share its seq and
are dropped first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.tables import read_table

# Routes: kind -> (method, path pattern, declared body fields).  {id} is the target.
ROUTES = {
    "register_patient": ("POST", r"/api/patients", ["patient_id", "name", "age", "gender", "emergency_level"]),
    "admit": ("POST", r"/api/admissions", ["admission_id", "patient_id", "doctor_id", "bed_id", "admission_date"]),
    "discharge": ("PUT", r"/api/admissions/(\d+)/discharge", ["discharge_date"]),
    "doctor_status": ("PUT", r"/api/doctors/(\d+)/status", ["availability_status"]),
    "bed_status": ("PUT", r"/api/beds/(\d+)/status", ["status"]),
    "add_bed": ("POST", r"/api/beds", ["bed_id", "ward_id", "bed_type"]),
    "remove_bed": ("DELETE", r"/api/beds/(\d+)", []),
    "register_inventory": ("POST", r"/api/inventory", ["resource_name", "hospital_id", "quantity", "threshold_level"]),
    "mark_read": ("POST", r"/api/notifications/(\d+)/read", []),
}
# Integer body fields; age, quantity and threshold are 32-bit, keys 64-bit.
INT32_FIELDS = {"age", "quantity", "threshold_level"}


def is_integer_field(name: str) -> bool:
    return name.endswith("_id") or name in INT32_FIELDS


def _all_fields():
    seen = []
    for _, _, fields in ROUTES.values():
        for f in fields:
            if f not in seen:
                seen.append(f)
    return seen


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(_field(v, name))


def _field_ok(v: Column, name: str) -> Column:
    t = _field_type(v, name)
    if is_integer_field(name):
        digits = (t == "STRING") & F.coalesce(F.variant_get(v, f"$.{name}", "string").rlike(r"^[0-9]+$"), F.lit(False))
        # What does not fit the table's column is no value of it.
        return F.coalesce((t == "BIGINT") | digits, F.lit(False)) & _typed(v, name).isNotNull()
    return F.coalesce(t == "STRING", F.lit(False))


def _ends_with_value(body: str) -> Column:
    """Whether nothing follows the JSON value in `body`.

    The parser stops after the first value.  Put into an array and into an object, the
    value is only followed by the right bracket in both if no text comes after it.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), body, F.lit("}")))
    return in_array.isNotNull() & in_object.isNotNull()


def _typed(v: Column, name: str) -> Column:
    if is_integer_field(name):
        as_long = F.coalesce(
            F.try_variant_get(v, f"$.{name}", "bigint"),
            F.try_variant_get(v, f"$.{name}", "string").try_cast("bigint"),
        )
        return as_long.try_cast("int") if name in INT32_FIELDS else as_long
    return F.try_variant_get(v, f"$.{name}", "string")


def classify(requests: DataFrame, only: tuple[str, ...] = tuple(ROUTES)) -> DataFrame:
    """seq, ts, method, path, username, body, kind, target_id, valid, reason, plus one
    typed column per declared body field (null where it does not apply).

    Requests of kinds that are not in `only` are unknown; their fields are not read.
    """
    routes = {name: route for name, route in ROUTES.items() if name in only}
    kind = F.lit("unknown")
    target = F.lit(None).cast("bigint")
    for name, (method, pattern, _) in reversed(list(routes.items())):
        hit = (F.col("method") == method) & F.col("path").rlike(f"^{pattern}$")
        kind = F.when(hit, F.lit(name)).otherwise(kind)
        if "(" in pattern:
            target = F.when(hit, F.regexp_extract("path", f"^{pattern}$", 1).try_cast("bigint")).otherwise(target)
    df = requests.select("*", kind.alias("kind"), target.alias("target_id"), F.try_parse_json("body").alias("_v"))
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)) & _ends_with_value("body")
    reason = F.when(F.col("kind") == "unknown", F.lit("unknown_route"))
    for name, (_, _, fields) in routes.items():
        if not fields:
            continue
        r = F.when(~is_object, F.lit("body_not_object"))
        for f in fields:
            r = r.when(~_field_ok(v, f), F.lit(f"bad_field:{f}"))
        reason = reason.when(F.col("kind") == name, r)
    # Extract a field only for the routes that declare it.
    typed = []
    for f in _all_fields():
        kinds = [k for k, (_, _, fields) in routes.items() if f in fields]
        none = F.lit(None).cast("int" if f in INT32_FIELDS else "bigint" if is_integer_field(f) else "string")
        typed.append((F.when(F.col("kind").isin(kinds), _typed(v, f)) if kinds else none).alias(f))
    return df.select(
        "seq", "ts", "method", "path", "username", "body", "kind", "target_id",
        reason.isNull().alias("valid"), reason.alias("reason"), *typed,
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The request log read with its declared schema, one row per distinct seq."""
    return read_table(spark, path, "api_request").dropDuplicates(["seq"])


def read_commands(requests: DataFrame) -> DataFrame:
    """seq, ts, kind, target_id, valid for every distinct request of the log.

    `requests` is the raw log; repeated deliveries are dropped here.
    """
    return classify(requests.dropDuplicates(["seq"])).select("seq", "ts", "kind", "target_id", "valid")


def commands_of(classified: DataFrame, kind: str) -> DataFrame:
    """The typed command table of one kind: seq, ts, target_id, valid and its fields."""
    fields = ROUTES[kind][2]
    return classified.filter(F.col("kind") == kind).select("seq", "ts", "target_id", "valid", *fields)


def quarantine(classified: DataFrame) -> DataFrame:
    """Requests set aside as malformed, with the reason."""
    return classified.filter(~F.col("valid")).select("seq", "ts", "method", "path", "username", "body", "kind", "reason")


def write_command_tables(classified: DataFrame, out_dir: str) -> dict[str, str]:
    """Write one typed table per kind and the quarantine under `out_dir`."""
    paths = {}
    for kind in list(ROUTES) + ["unknown"]:
        if kind == "unknown":
            continue
        p = f"{out_dir.rstrip('/')}/commands/{kind}"
        commands_of(classified, kind).write.mode("errorifexists").parquet(p)
        paths[kind] = p
    q = f"{out_dir.rstrip('/')}/quarantine"
    quarantine(classified).write.mode("errorifexists").parquet(q)
    paths["quarantine"] = q
    return paths


def route_pattern(kind: str) -> str:
    """The anchored path pattern of a route (for documentation and tests)."""
    return "^" + ROUTES[kind][1] + "$"

