"""Admissions and discharges in bulk, exactly as if applied one at a time.

An admission request is assessed by nine checks in order: patient_missing,
doctor_missing, doctor_fatigued, specialization_not_allowed,
patient_already_active, bed_missing, bed_not_available, bed_type_not_allowed,
duplicate_admission_id.  A discharge is assessed by admission_missing,
already_discharged and date_before_admission.  Requests change shared state
(a bed becomes Occupied, a patient Active, an admission id taken, a doctor
Fatigued or freed), so whether a request passes depends on which earlier
requests passed.

The engine works in passes.  Each pass assesses all requests at once against the
requests that the pass before accepted, and the passes end when one accepts just
what the last one did.  A request depends on earlier requests only, so every pass
settles at least the earliest one still open, and usually most of them: the number
of passes follows the longest chain in which one outcome turns the next, not the
number of requests that share a bed, patient or doctor.  The result is that of
applying the requests one at a time.  Each pass is written to the shared checkpoint
folder.

State "as of" a request is read with window functions over per-key timelines of
events and requests sorted by seq (running sums and last values), never by
pairing every request with every event of its key.

Three modes share the engine:

* ``resolve``: fatigue is taken from the stored tables only (status Fatigued).
* ``admit``: an accepted Critical admission counts the doctor's Critical
  admissions of the last 12 hours (stored and accepted, itself included); at 5
  or more the doctor is Fatigued until ts + 8 h; a doctor is fatigued for a
  request when Fatigued and the deadline is null or after the request's ts.
* ``census``: as ``admit``, plus discharges (which free beds, patients and
  doctors), and before each request any Fatigued doctor whose deadline is at or
  before that request's ts becomes Available.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.rules import bed_type_allowed, specialization_allowed
from wardflow.functions.text import is_active, is_value
from wardflow.operators.reactions import critical_admissions, micros, trailing_counts
from wardflow.session import cut
from wardflow.sources.schemas import ADMISSION, BED, DOCTOR
from wardflow.sources.tables import Tables

FATIGUE_LIMIT = 5
WINDOW_HOURS = 12
REST_HOURS = 8
# The expiry_seq of a rest that no request ends.
NEVER = 2**63 - 1

ADMIT_REASONS = [
    "patient_missing",
    "doctor_missing",
    "doctor_fatigued",
    "specialization_not_allowed",
    "patient_already_active",
    "bed_missing",
    "bed_not_available",
    "bed_type_not_allowed",
    "duplicate_admission_id",
]

EVENT_SCHEMA = (
    "seq long, kind string, ts timestamp_ntz, admission_id long, patient_id long, doctor_id long, bed_id long, "
    "critical boolean, d_patient int, d_doctor int, bed_status string, doc_sets boolean, doc_state string, "
    "until timestamp_ntz, expiry_seq long, clock timestamp_ntz, adm_ts timestamp_ntz, discharge_date date"
)


def _hours(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(n))


# --------------------------------------------------------------------------- request tables

def admit_requests(commands: DataFrame) -> DataFrame:
    """Typed admit commands (seq, ts, valid, admission_id, patient_id, doctor_id,
    bed_id) in the engine's request shape.  The body's admission_date is ignored."""
    return commands.select(
        "seq", "ts", F.lit("admit").alias("kind"), "valid", "admission_id", "patient_id", "doctor_id", "bed_id",
        F.lit(None).cast("date").alias("discharge_date"),
    )


def calendar_date(text: str) -> Column:
    """The date that a text column gives as YYYY-MM-DD; null for any other text."""
    parsed = F.to_date(F.try_to_timestamp(F.col(text), F.lit("yyyy-MM-dd")))
    return F.when(F.col(text).rlike(r"^\d{4}-\d{2}-\d{2}$") & (F.date_format(parsed, "yyyy-MM-dd") == F.col(text)), parsed)


def discharge_requests(commands: DataFrame) -> DataFrame:
    """Typed discharge commands (seq, ts, valid, target_id, discharge_date text) in
    the engine's request shape; a date that is not YYYY-MM-DD makes it malformed."""
    day = calendar_date("discharge_date")
    return commands.select(
        "seq", "ts", F.lit("discharge").alias("kind"), (F.col("valid") & day.isNotNull()).alias("valid"),
        F.col("target_id").alias("admission_id"), F.lit(None).cast("bigint").alias("patient_id"),
        F.lit(None).cast("bigint").alias("doctor_id"), F.lit(None).cast("bigint").alias("bed_id"),
        day.alias("discharge_date"),
    )


# --------------------------------------------------------------------------- stored lookups

def _lookups(t: Tables) -> dict[str, DataFrame]:
    """Per-key facts from the stored tables, one row per key."""
    active = t.admission.filter(is_active("status"))
    return {
        "patient": t.patient.groupBy("patient_id").agg(F.first("emergency_level").alias("level"))
        .withColumn("p_ok", F.lit(True)),
        "doctor": t.doctor.groupBy("doctor_id").agg(
            F.first("specialization").alias("spec"),
            F.first(is_value("availability_status", "Fatigued")).alias("s_fat"),
            F.first("fatigued_until").alias("s_until"),
        ).withColumn("d_ok", F.lit(True)),
        "bed": t.bed.groupBy("bed_id").agg(F.first("bed_type").alias("btype"), F.first("status").alias("s_bed"))
        .withColumn("b_ok", F.lit(True)),
        "admission": t.admission.groupBy("admission_id").agg(
            F.first("status").alias("a_status"), F.first("admission_date").alias("a_date"),
            F.first("patient_id").alias("a_patient"), F.first("doctor_id").alias("a_doctor"),
            F.first("bed_id").alias("a_bed"),
        ).withColumn("a_ok", F.lit(True)),
        "patient_active": active.groupBy("patient_id").agg(F.count(F.lit(1)).cast("int").alias("s_pact")),
        "doctor_active": active.groupBy("doctor_id").agg(F.count(F.lit(1)).cast("int").alias("s_dact")),
    }


def _static(t: Tables, reqs: DataFrame, mode: str, look: dict | None = None) -> DataFrame:
    """Requests with everything that depends on the stored tables alone, and
    `eligible`: whether the request could be accepted at all."""
    look = look or _lookups(t)
    r = reqs.join(look["admission"], "admission_id", "left")
    # A discharge of a stored admission acts on that admission's patient, doctor and bed.
    is_dis = F.col("kind") == "discharge"
    r = r.withColumns({
        "patient_id": F.when(is_dis, F.col("a_patient")).otherwise(F.col("patient_id")),
        "doctor_id": F.when(is_dis, F.col("a_doctor")).otherwise(F.col("doctor_id")),
        "bed_id": F.when(is_dis, F.col("a_bed")).otherwise(F.col("bed_id")),
    })
    r = r.join(look["patient"], "patient_id", "left").join(look["doctor"], "doctor_id", "left")
    r = r.join(look["bed"], "bed_id", "left")
    r = r.fillna({"p_ok": False, "d_ok": False, "b_ok": False, "a_ok": False})
    r = r.withColumns({
        "critical": is_value("level", "Critical"),
        "spec_ok": specialization_allowed("level", "spec"),
        "btype_ok": bed_type_allowed("level", "btype"),
        "s_fat": F.coalesce("s_fat", F.lit(False)),
    })
    admit_ok = (
        F.col("valid") & F.col("p_ok") & F.col("d_ok") & F.col("spec_ok") & F.col("b_ok") & F.col("btype_ok")
        & ~F.col("a_ok")
    )
    if mode in ("resolve", "admit"):
        # Without discharges, a stored Active patient or a bed that is not
        # Available stays so for the whole batch.
        pact = look["patient_active"].withColumnRenamed("patient_id", "_pp")
        r = r.join(pact, r["patient_id"] == pact["_pp"], "left").drop("_pp")
        admit_ok = admit_ok & F.coalesce(F.col("s_pact") == 0, F.lit(True)) & is_value("s_bed", "Available")
    if mode == "resolve":
        admit_ok = admit_ok & ~F.col("s_fat")
    r = r.withColumn("eligible", F.when(F.col("kind") == "admit", admit_ok).otherwise(F.col("valid")))
    return r.drop("s_pact") if "s_pact" in r.columns else r


def _stored_critical_counts(t: Tables, reqs: DataFrame) -> DataFrame:
    """seq, s_crit: stored Critical admissions of the request's doctor dated in
    [ts - 12 h, ts], for Critical admit requests (day-split range window)."""
    stored = critical_admissions(t).select("doctor_id", F.col("admission_date").alias("t"),
                                           F.lit(None).cast("long").alias("seq"), F.lit(1).alias("_ev"))
    probes = reqs.filter((F.col("kind") == "admit") & F.col("critical") & F.col("doctor_id").isNotNull()).select(
        "doctor_id", F.col("ts").alias("t"), "seq", F.lit(0).alias("_ev"))
    rows = stored.unionByName(probes).withColumn("_us", micros("t"))
    rows = rows.withColumn("_day", F.floor(F.col("_us") / (24 * 3_600_000_000)))
    own = rows.withColumn("_own", F.lit(True))
    ctx = rows.filter(F.col("_ev") == 1).withColumn("_day", F.col("_day") + 1).withColumn("_own", F.lit(False))
    w = Window.partitionBy("doctor_id", "_day").orderBy("_us").rangeBetween(-WINDOW_HOURS * 3_600_000_000, 0)
    both = own.unionByName(ctx).withColumn("s_crit", F.sum("_ev").over(w))
    return both.filter(F.col("_own") & (F.col("_ev") == 0)).select("seq", F.col("s_crit").cast("int").alias("s_crit"))


def _clocks(reqs: DataFrame) -> DataFrame:
    """seq, ts, clock, block: the clock is the latest ts among all requests up to this one.

    Requests are dealt into blocks by seq; one row per block carries the latest ts of the
    blocks before it.
    """
    parts = int(reqs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = cut(reqs.select("seq", "ts").repartitionByRange(parts, "seq").withColumn("block", F.spark_partition_id()))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = placed.groupBy("block").agg(F.max("ts").alias("_end")).select(
        "block", F.max("_end").over(earlier).alias("_before"))
    so_far = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.join(ends, "block").select(
        "seq", "ts", F.greatest("_before", F.max("ts").over(so_far)).alias("clock"), "block")


def _late_expiries(clocks: DataFrame, late: DataFrame) -> DataFrame:
    """late(seq, until) -> seq, expiry_seq: the first later request dated at or after `until`.

    Only for rests that the clock had already passed when they began, because their request
    came hours late.  Such a rest ends in its own block of requests or in the first later
    block that reaches the deadline, so it meets the requests of two blocks at most.
    """
    own = late.join(clocks.select("seq", "block"), "seq")
    ends = clocks.groupBy("block").agg(F.max("ts").alias("_end")).withColumnRenamed("block", "_next")
    later = own.join(ends, (F.col("_next") > F.col("block")) & (F.col("_end") >= F.col("until"))).groupBy(
        "seq", "until").agg(F.min("_next").alias("block"))
    reqs = clocks.select(F.col("seq").alias("_rseq"), F.col("ts").alias("_rts"), "block")
    found = own.unionByName(later).join(reqs, "block").filter(
        (F.col("_rseq") > F.col("seq")) & (F.col("_rts") >= F.col("until")))
    first = found.groupBy("seq").agg(F.min("_rseq").alias("expiry_seq"))
    return late.select("seq").join(first, "seq", "left").select(
        "seq", F.coalesce("expiry_seq", F.lit(NEVER)).alias("expiry_seq"))


def _rest_over(until: Column, expiry_seq: Column, clock: Column, seq: Column) -> Column:
    """Whether a rest has ended before request `seq` is handled, at which the clock shows `clock`."""
    return F.coalesce(F.when(expiry_seq.isNotNull(), expiry_seq <= seq).otherwise(clock >= until), F.lit(False))


# --------------------------------------------------------------------------- point-in-time state

def _before(key: str):
    """Rows of the same key strictly earlier in seq; a request sorts before its own event."""
    return Window.partitionBy(key).orderBy("seq", "_is_event").rowsBetween(Window.unboundedPreceding, -1)


def _timeline(cands: DataFrame, events: DataFrame, key: str, event_cols: list[str], outs: dict) -> DataFrame:
    """seq -> aggregates (outs: name -> fn(window)) over events of the same key
    with a smaller seq.  Requests and events are one sorted timeline per key."""
    ev = events.filter(F.col(key).isNotNull()).select("seq", key, F.lit(1).alias("_is_event"), *event_cols)
    c = cands.filter(F.col(key).isNotNull()).select(
        "seq", key, F.lit(0).alias("_is_event"),
        *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in event_cols])
    w = _before(key)
    both = c.unionByName(ev)
    return both.select("seq", "_is_event", *[fn(w).alias(n) for n, fn in outs.items()]).filter(
        F.col("_is_event") == 0).drop("_is_event")


def _stored_state(cands: DataFrame, look: dict) -> DataFrame:
    """Candidates with the state of the stored tables, as if no request had been accepted."""
    s = cands.join(look["patient_active"], "patient_id", "left").join(look["doctor_active"], "doctor_id", "left")
    nothing = {
        "e_admit": "struct<ts timestamp_ntz, p long, d long, b long>", "e_discharged": "int", "bed_now": "string",
        "d_last": "struct<state string, until timestamp_ntz, exp long>",
    }
    s = s.withColumns({name: F.lit(None).cast(kind) for name, kind in nothing.items()})
    return s.withColumns({"p_delta": F.lit(0), "d_delta": F.lit(0)}).fillna({"s_pact": 0, "s_dact": 0})


def _state(cands: DataFrame, events: DataFrame | None, mode: str, look: dict) -> DataFrame:
    """Candidates with the state left by the accepted requests before them."""
    if events is None:
        return _stored_state(cands, look)
    adm = _timeline(cands, events, "admission_id", ["kind", "adm_ts", "patient_id", "doctor_id", "bed_id"], {
        "e_admit": lambda w: F.max(F.when(F.col("kind") == "admit", F.struct(
            F.col("adm_ts").alias("ts"), F.col("patient_id").alias("p"), F.col("doctor_id").alias("d"),
            F.col("bed_id").alias("b")))).over(w),
        "e_discharged": lambda w: F.max((F.col("kind") == "discharge").cast("int")).over(w),
    })
    s = cands.join(adm, "seq", "left")
    # Discharges of admissions accepted earlier in the batch act on that admission's keys.
    is_dis = F.col("kind") == "discharge"
    s = s.withColumns({
        "patient_id": F.when(is_dis, F.coalesce("patient_id", F.col("e_admit.p"))).otherwise(F.col("patient_id")),
        "doctor_id": F.when(is_dis, F.coalesce("doctor_id", F.col("e_admit.d"))).otherwise(F.col("doctor_id")),
        "bed_id": F.when(is_dis, F.coalesce("bed_id", F.col("e_admit.b"))).otherwise(F.col("bed_id")),
    })
    s = s.drop("s_bed").join(look["bed"].select("bed_id", "s_bed"), "bed_id", "left")
    s = s.join(look["patient_active"], "patient_id", "left").join(look["doctor_active"], "doctor_id", "left")
    s = s.fillna({"s_pact": 0, "s_dact": 0})
    pat = _timeline(s, events, "patient_id", ["d_patient"], {
        "p_delta": lambda w: F.sum("d_patient").over(w)})
    bed = _timeline(s, events, "bed_id", ["bed_status"], {
        "bed_now": lambda w: F.last("bed_status", ignorenulls=True).over(w)})
    s = s.join(pat, "seq", "left").join(bed, "seq", "left")
    if mode != "resolve":
        doc = _timeline(s, events, "doctor_id", ["d_doctor", "doc_sets", "doc_state", "until", "expiry_seq"], {
            "d_delta": lambda w: F.sum("d_doctor").over(w),
            "d_last": lambda w: F.last(F.when(F.col("doc_sets"), F.struct(
                F.col("doc_state").alias("state"), F.col("until").alias("until"),
                F.col("expiry_seq").alias("exp"))), ignorenulls=True).over(w),
        })
        s = s.join(doc, "seq", "left")
    return s.fillna({c: 0 for c in ("p_delta", "d_delta") if c in s.columns})


# --------------------------------------------------------------------------- checking requests

def _assess(cands: DataFrame, events: DataFrame | None, mode: str, look: dict) -> DataFrame:
    """Candidates with `reason` (null = accepted), assessed against the accepted
    requests with a smaller seq (None: against the stored tables alone), plus what an
    accepted one changes."""
    s = _state(cands, events, mode, look)
    is_admit = F.col("kind") == "admit"
    from_event = F.col("e_admit").isNotNull()
    tgt_exists = F.col("a_ok") | from_event
    tgt_date = F.coalesce(F.col("a_date"), F.col("e_admit.ts"))
    already = is_value("a_status", "Discharged") | F.coalesce(F.col("e_discharged") == 1, F.lit(False))
    pat_active = (F.col("s_pact") + F.col("p_delta")) > 0
    bed_status = F.coalesce(F.col("bed_now"), F.col("s_bed"))
    if mode == "resolve":
        fatigued = F.col("s_fat")
    else:
        last = F.col("d_last")
        has = last.isNotNull()
        src_fat = F.when(has, last["state"] == "Fatigued").otherwise(F.col("s_fat"))
        src_until = F.when(has, last["until"]).otherwise(F.col("s_until"))
        if mode == "census":
            fatigued = src_fat & ~_rest_over(src_until, last["exp"], F.col("clock"), F.col("seq"))
        else:
            fatigued = src_fat & (src_until.isNull() | (src_until > F.col("ts")))
    admit_reason = F.when(~F.col("valid"), "malformed")
    for name, bad in [
        ("patient_missing", ~F.col("p_ok")),
        ("doctor_missing", ~F.col("d_ok")),
        ("doctor_fatigued", F.coalesce(fatigued, F.lit(False))),
        ("specialization_not_allowed", ~F.col("spec_ok")),
        ("patient_already_active", pat_active),
        ("bed_missing", ~F.col("b_ok")),
        ("bed_not_available", ~is_value(bed_status, "Available")),
        ("bed_type_not_allowed", ~F.col("btype_ok")),
        ("duplicate_admission_id", F.col("a_ok") | from_event),
    ]:
        admit_reason = admit_reason.when(bad, name)
    discharge_reason = (
        F.when(~F.col("valid"), "malformed")
        .when(~tgt_exists, "admission_missing")
        .when(already, "already_discharged")
        .when(F.col("discharge_date") < F.to_date(tgt_date), "date_before_admission")
    )
    return s.withColumns({
        "reason": F.when(is_admit, admit_reason).otherwise(discharge_reason),
        "was_active": F.when(is_admit, F.lit(False)).when(from_event, F.lit(True)).otherwise(is_active("a_status")),
    })


def _accepted_critical(acc: DataFrame, events: DataFrame) -> DataFrame:
    """seq, e_crit: Critical admissions of the same doctor accepted before this one and dated
    in the 12 hours up to it.  Both sides meet by doctor and half-day."""
    half_day = F.floor(micros("ts") / (WINDOW_HOURS * 3_600_000_000))
    ev = events.filter((F.col("kind") == "admit") & F.col("critical")).select(
        "doctor_id", F.explode(F.array(half_day, half_day + 1)).alias("_half"),
        F.col("seq").alias("_eseq"), F.col("ts").alias("_ets"))
    probe = acc.filter((F.col("kind") == "admit") & F.col("critical")).select(
        "seq", "ts", "doctor_id", half_day.alias("_half"))
    near = probe.join(ev, ["doctor_id", "_half"]).filter(
        (F.col("_eseq") < F.col("seq")) & F.col("_ets").between(F.col("ts") - _hours(WINDOW_HOURS), F.col("ts")))
    return near.groupBy("seq").agg(F.count(F.lit(1)).cast("int").alias("e_crit"))


def _events_of(assessed: DataFrame, events: DataFrame | None, mode: str, clocks: DataFrame | None) -> DataFrame:
    """The events produced by the accepted rows of `assessed`."""
    acc = assessed.filter(F.col("reason").isNull())
    is_admit = F.col("kind") == "admit"
    triggered, remaining = F.lit(False), F.lit(None).cast("int")
    if mode in ("admit", "census"):
        acc = acc.withColumn("e_crit", F.lit(0)) if events is None else acc.join(
            _accepted_critical(acc, events), "seq", "left")
        triggered = is_admit & F.col("critical") & (
            F.coalesce("s_crit", F.lit(0)) + F.coalesce("e_crit", F.lit(0)) + 1 >= FATIGUE_LIMIT)
    if mode != "resolve":
        remaining = F.col("s_dact") + F.col("d_delta") - F.col("was_active").cast("int")
    delta = F.when(is_admit, 1).when(F.col("was_active"), -1).otherwise(0)
    out = acc.select(
        "seq", "kind", "ts", "admission_id", "patient_id", "doctor_id", "bed_id",
        F.coalesce("critical", F.lit(False)).alias("critical"),
        delta.alias("d_patient"), delta.alias("d_doctor"),
        F.when(is_admit, "Occupied").otherwise("Available").alias("bed_status"),
        F.when(is_admit, F.lit(True)).otherwise(F.coalesce(remaining == 0, F.lit(False))).alias("doc_sets"),
        F.when(is_admit, F.when(triggered, "Fatigued").otherwise("Busy")).otherwise("Available").alias("doc_state"),
        F.when(triggered, F.col("ts") + _hours(REST_HOURS)).alias("until"),
        F.lit(None).cast("long").alias("expiry_seq"),
        "clock",
        F.when(is_admit, F.col("ts")).alias("adm_ts"),
        F.when(~is_admit, F.col("discharge_date")).alias("discharge_date"),
    )
    if mode == "census":
        out = cut(out)
        late = out.filter(F.col("clock") >= F.col("until")).select("seq", "until")
        if not late.isEmpty():
            out = out.drop("expiry_seq").join(_late_expiries(clocks, late), "seq", "left")
    return out.select(*[f.split(" ")[0] for f in EVENT_SCHEMA.split(", ")])


# --------------------------------------------------------------------------- the engine

def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def run_requests(t: Tables, reqs: DataFrame, mode: str, stats: dict | None = None):
    """Decide every request as if applied one at a time in seq order.

    Returns (outcomes: seq, kind, accepted, reason; events of the accepted ones).
    """
    look = {name: cut(df) for name, df in _lookups(t).items()}
    reqs = cut(reqs)
    r = _static(t, reqs, mode, look)
    if mode in ("admit", "census"):
        r = r.join(_stored_critical_counts(t, r), "seq", "left")
    clocks = None
    if mode == "census":
        clocks = cut(_clocks(reqs))
        r = r.join(clocks.select("seq", "clock"), "seq")
    else:
        r = r.withColumn("clock", F.lit(None).cast("timestamp_ntz"))
    r = cut(r)
    open_requests = r.filter("eligible")
    events = None
    passes = 0
    while True:
        passes += 1
        assessed = cut(_assess(open_requests, events, mode, look))
        accepted = cut(_events_of(assessed, events, mode, clocks))
        if events is not None and _same(accepted, events):
            break
        events = accepted
    if stats is not None:
        stats["passes"] = passes
    final = _assess(r, events, mode, look)
    return final.select("seq", "kind", F.col("reason").isNull().alias("accepted"), "reason"), events


# --------------------------------------------------------------------------- results

def validate_admissions(t: Tables, commands: DataFrame) -> DataFrame:
    """Each admission request assessed alone against the stored tables:
    seq, passed, reason."""
    look = _lookups(t)
    r = _static(t, admit_requests(commands), "resolve", look)
    j = _assess(r, None, "resolve", look)
    return j.select("seq", F.col("reason").isNull().alias("passed"), "reason")


def resolve_admission_conflicts(t: Tables, commands: DataFrame) -> DataFrame:
    """Competing admission requests decided as if applied one at a time (no fatigue)."""
    out, _ = run_requests(t, admit_requests(commands), "resolve")
    return out.select("seq", "accepted", "reason")


def apply_events(t: Tables, events: DataFrame, reqs: DataFrame | None, mode: str) -> dict:
    """The admission, bed and doctor tables after the accepted requests."""
    admits = events.filter(F.col("kind") == "admit")
    discharges = events.filter(F.col("kind") == "discharge").select(
        "admission_id", F.col("discharge_date").alias("_dd"))
    new_rows = admits.select(
        "admission_id", F.col("adm_ts").alias("admission_date"), F.lit(None).cast("date").alias("discharge_date"),
        F.lit("Active").alias("status"), "patient_id", "doctor_id", "bed_id",
    )
    adm = t.admission.unionByName(new_rows).join(discharges, "admission_id", "left").select(
        "admission_id", "admission_date",
        F.when(F.col("_dd").isNotNull(), F.col("_dd")).otherwise(F.col("discharge_date")).alias("discharge_date"),
        F.when(F.col("_dd").isNotNull(), F.lit("Discharged")).otherwise(F.col("status")).alias("status"),
        "patient_id", "doctor_id", "bed_id",
    )
    bed_last = events.groupBy("bed_id").agg(F.max_by("bed_status", "seq").alias("_bs"))
    bed = t.bed.join(bed_last, "bed_id", "left").select(
        "bed_id", "bed_type", F.coalesce("_bs", "status").alias("status"), "ward_id")
    # A doctor's status is that of the last event that sets one; a rest ends once it is over
    # at the next such event, or at the last request of all.
    w = Window.partitionBy("doctor_id").orderBy("seq")
    sets = events.filter("doc_sets").withColumns({
        "_next_clock": F.lead("clock").over(w), "_next_seq": F.lead("seq").over(w)})
    end = reqs.agg(F.max("ts").alias("_end")) if mode == "census" else t.spark.createDataFrame(
        [(None,)], "_end timestamp_ntz")
    sets = sets.crossJoin(end).withColumn("_over", _rest_over(
        F.col("until"), F.col("expiry_seq"), F.coalesce("_next_clock", "_end"),
        F.coalesce("_next_seq", F.lit(NEVER - 1))))
    last = sets.groupBy("doctor_id").agg(
        F.max_by(F.struct("doc_state", "_over"), "seq").alias("_last"),
        F.max_by(F.struct("until", "_over"), F.when(F.col("until").isNotNull(), F.col("seq"))).alias("_rest"),
        F.min_by("clock", "seq").alias("_first_clock"),
    )
    d = t.doctor.join(last, "doctor_id", "left").crossJoin(end)
    stored_over = is_value("availability_status", "Fatigued") & F.coalesce(
        F.coalesce("_first_clock", "_end") >= F.col("fatigued_until"), F.lit(False))
    last, rest = F.col("_last"), F.col("_rest")
    doctor = d.select(
        "doctor_id", "name", "specialization",
        F.when(last.isNotNull(), F.when(last["_over"], "Available").otherwise(last["doc_state"]))
        .when(stored_over, "Available").otherwise(F.col("availability_status")).alias("availability_status"),
        F.when(rest.isNotNull(), F.when(~rest["_over"], rest["until"]))
        .when(~stored_over, F.col("fatigued_until")).alias("fatigued_until"),
    )
    return {
        "admission": adm.select(*ADMISSION.fieldNames()),
        "bed": bed.select(*BED.fieldNames()),
        "doctor": doctor.select(*DOCTOR.fieldNames()),
    }


def admit_patients(t: Tables, commands: DataFrame):
    """Admit in bulk with conflict resolution, occupancy and fatigue.
    Returns (new admission/bed/doctor tables, outcomes)."""
    out, events = run_requests(t, admit_requests(commands), "admit")
    return apply_events(t, events, None, "admit"), out.select("seq", "accepted", "reason")


def discharge_patients(t: Tables, commands: DataFrame):
    """Discharge in bulk; beds and doctors are freed as the discharge trigger does.
    Returns (new admission/bed/doctor tables, outcomes).

    A discharge depends only on earlier ones of the same admission, so the earliest that could
    be accepted is, and all later ones find the admission discharged.  A doctor's Active
    admissions only get fewer, so the doctor is freed if none remains at the end.
    """
    stored = t.admission.select("admission_id", F.struct(
        "admission_date", "status", "doctor_id", "bed_id").alias("stay"))
    r = discharge_requests(commands).select("seq", "valid", "admission_id", "discharge_date").join(
        stored, "admission_id", "left")
    gone = is_value("stay.status", "Discharged")
    early = F.col("discharge_date") < F.to_date("stay.admission_date")
    r = cut(r.withColumn("could", F.coalesce(F.col("valid") & F.col("stay").isNotNull() & ~gone & ~early, F.lit(False))))
    first = r.filter("could").groupBy("admission_id").agg(F.min("seq").alias("first"))
    r = r.join(first, "admission_id", "left").withColumn(
        "reason", F.when(~F.col("valid"), "malformed").when(F.col("stay").isNull(), "admission_missing")
        .when(gone | (F.col("seq") > F.col("first")), "already_discharged").when(early, "date_before_admission"))
    r = cut(r)
    done = r.filter("reason IS NULL")
    admission = t.admission.join(done.select("admission_id", F.col("discharge_date").alias("day")), "admission_id", "left")
    admission = admission.withColumns({
        "discharge_date": F.coalesce("day", "discharge_date"),
        "status": F.when(F.col("day").isNotNull(), "Discharged").otherwise(F.col("status")),
    }).select(*ADMISSION.fieldNames())
    holding = admission.filter(is_active("status")).select("doctor_id")
    doctors = done.select("stay.doctor_id").distinct().join(holding, "doctor_id", "left_anti")
    tables = {
        "admission": admission,
        "bed": _freed(t.bed, done.select("stay.bed_id").distinct(), "status").select(*BED.fieldNames()),
        "doctor": _freed(t.doctor, doctors, "availability_status").select(*DOCTOR.fieldNames()),
    }
    return tables, r.select("seq", F.col("reason").isNull().alias("accepted"), "reason")


def _freed(df: DataFrame, keys: DataFrame, status: str) -> DataFrame:
    """`df` with the rows that the one column of `keys` names set to Available."""
    marked = df.join(keys.withColumn("freed", F.lit(True)), keys.columns[0], "left")
    return marked.withColumn(status, F.when(F.col("freed"), "Available").otherwise(F.col(status))).drop("freed")


def census_requests(admit_cmds: DataFrame, discharge_cmds: DataFrame) -> DataFrame:
    """Admit and discharge commands as one request table in seq order."""
    return admit_requests(admit_cmds).unionByName(discharge_requests(discharge_cmds))


def replay_census(t: Tables, admit_cmds: DataFrame, discharge_cmds: DataFrame, stats: dict | None = None):
    """Admits and discharges together in seq order, fatigue expiring before each
    request.  Returns (new admission/bed/doctor tables, outcomes)."""
    reqs = census_requests(admit_cmds, discharge_cmds)
    out, events = run_requests(t, reqs, "census", stats)
    return apply_events(t, events, reqs, "census"), out


def entity_status(tables: dict) -> DataFrame:
    """entity, id, status for every bed and doctor row."""
    return tables["bed"].select(F.lit("bed").alias("entity"), F.col("bed_id").alias("id"), "status").unionByName(
        tables["doctor"].select(F.lit("doctor").alias("entity"), F.col("doctor_id").alias("id"),
                                F.col("availability_status").alias("status"))
    )

