"""Brings a whole snapshot up to date with both feeds, as if every row had been applied one at a time.

Service requests and stock movements share one arrival order, `seq`.  What they read and
change falls into parts that don't need each other's outcomes:

* new patients and new stock rows are only ever added, so each has the `seq` from which on
  it is there, known from `register_patients` and `register_inventory`;
* stock movements then run through the spread fold of `stock`, over old and new items, and
  their alerts get their ids in arrival order, which read marks can name;
* admissions, discharges, and changes of beds and doctors depend on each other.  They are
  decided in passes: each judges requests against those that were accepted so far, and the
  next one takes up only requests that share an admission, patient, bed or doctor with one
  whose effect has just changed.  A request depends on earlier ones only, so this ends, and
  with the result of applying them in order.

What the accepted requests before a given one have done to its admission, patient or bed is read
block by block of the feed: inside the request's own block row by row, and from the blocks before
it as one row each.  The requests of one doctor or bed are decided in order within a pass (see
`walks`), so the number of passes doesn't grow with the requests for a busy one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.rules import bed_type_allowed, specialization_allowed
from wardflow.functions.text import BED_STATUS, DOCTOR_STATUS, canonical, is_active, is_value
from wardflow.operators import admissions, changes, stock
from wardflow.operators.walks import ABSENT, ENDED, STORED, walk_beds, walk_doctors
from wardflow.session import cut_packed as cut
from wardflow.sources.requests import commands_of
from wardflow.sources.schemas import ADMISSION, BED, DOCTOR
from wardflow.sources.tables import Tables

#: Requests whose outcomes depend on each other.
CENSUS = ["admit", "discharge", "doctor_status", "bed_status", "add_bed", "remove_bed"]
KEYS = ["admission_id", "patient_id", "doctor_id", "bed_id"]

ADMISSION_STATE = ("struct<admission_date:timestamp_ntz,discharge_date:date,status:string,patient_id:bigint,"
                   "doctor_id:bigint,bed_id:bigint>")
BED_STATE = "struct<there:boolean,bed_type:string,status:string,ward_id:bigint>"
DOCTOR_STATE = "struct<status:string,until:timestamp_ntz,keeps_until:boolean,expiry_seq:bigint>"
#: What an accepted request leaves: the new state of its admission, bed and doctor, each null
#: if untouched, and by how much it changes the number of its patient's and doctor's stays.
EVENT = ["block", "ts", "clock", "kind", *KEYS, "critical", "stays", "admission", "bed", "doctor"]


# --------------------------------------------------------------------------- requests and stored facts

def _census_requests(classified: DataFrame, clocks: DataFrame) -> DataFrame:
    """Requests of the kinds in CENSUS, the key that their path names in its own column.

    Statuses and bed types are null if they are none that can be asked for.
    """
    kind, target = F.col("kind"), F.col("target_id")
    day = admissions.calendar_date("discharge_date")
    return classified.filter(kind.isin(CENSUS)).join(clocks.select("seq", "clock", "block"), "seq").select(
        "seq", "block", "ts", "clock", "kind", (F.col("valid") & ((kind != "discharge") | day.isNotNull())).alias("valid"),
        F.when(kind == "discharge", target).otherwise(F.col("admission_id")).alias("admission_id"),
        F.when(kind == "admit", F.col("patient_id")).alias("patient_id"),
        F.when(kind == "doctor_status", target).otherwise(F.col("doctor_id")).alias("doctor_id"),
        F.when(kind.isin("bed_status", "remove_bed"), target).otherwise(F.col("bed_id")).alias("bed_id"),
        "ward_id", canonical("bed_type", changes.CREATABLE_BED_TYPES).alias("bed_type"),
        canonical("availability_status", DOCTOR_STATUS).alias("availability_status"),
        canonical("status", BED_STATUS).alias("status"), day.alias("day"))


def _patients(t: Tables, registered: DataFrame) -> DataFrame:
    """patient_id, level, since: the patient is there for requests after `since`."""
    level = F.col("emergency_level").alias("level")
    stored = t.patient.select("patient_id", level, F.lit(-(2**63)).alias("since"))
    return stored.unionByName(registered.select("patient_id", level, F.col("seq").alias("since")))


def _stored_facts(t: Tables) -> dict[str, DataFrame]:
    """What the stored tables say of each key; keys that only admissions name are there too."""
    stays = t.admission.filter(is_active("status"))
    beds = t.bed.select("bed_id", F.struct(F.lit(True).alias("there"), "bed_type", "status", "ward_id").cast(
        BED_STATE).alias("stored_bed"))
    doctors = t.doctor.select(
        "doctor_id", F.struct(
            F.col("availability_status").alias("status"), F.col("fatigued_until").alias("until"),
            F.lit(False).alias("keeps_until"), F.lit(None).alias("expiry_seq")).cast(DOCTOR_STATE).alias("stored_doctor"))
    facts = {
        "admission_id": t.admission.select("admission_id", F.struct(
            *(c for c in ADMISSION.fieldNames() if c != "admission_id")).cast(ADMISSION_STATE).alias("stored_admission")),
        "patient_id": stays.groupBy("patient_id").agg(F.count(F.lit(1)).alias("patient_stays")),
        "doctor_id": doctors.join(stays.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("doctor_stays")),
                                  "doctor_id", "full"),
        "bed_id": beds.join(t.admission.select("bed_id", F.lit(True).alias("referenced")).distinct(), "bed_id", "full"),
    }
    return {key: cut(rows) for key, rows in facts.items()}


def _with_stored(t: Tables, requests: DataFrame, clocks: DataFrame) -> DataFrame:
    """Requests with s_crit, the doctor's stored Critical admissions of the last hours, rest_ends and asked_for, the
    first admission that a request asks for under their admission_id.

    A rest that the clock has passed when its request comes ends with request `rest_ends`; others end by the clock.
    """
    requests = cut(requests)
    until = F.col("ts") + admissions._hours(admissions.REST_HOURS)
    tires = F.when(F.col("kind") == "admit", F.col("critical")).otherwise(is_value("availability_status", "Fatigued"))
    late = cut(requests.filter(tires & (F.col("clock") >= until)).select("seq", until.alias("until")))
    ends = admissions._late_expiries(clocks, late).withColumnRenamed("expiry_seq", "rest_ends")
    asked_for = requests.filter("kind = 'admit' AND valid").groupBy("admission_id").agg(F.min_by(_admitted(), "seq").alias("asked_for"))
    return cut(requests.join(admissions._stored_critical_counts(t, requests), "seq", "left").join(ends, "seq", "left").join(
        asked_for, "admission_id", "left"))


# --------------------------------------------------------------------------- state before a request

def state_before(requests: DataFrame, events: DataFrame, key: str, total: str | None = None,
                 last: str | None = None) -> DataFrame:
    """seq, `key` and, over the events of the request's `key` before it, the sum of `total` and the newest `last`.

    Both tables have seq, block and the key; blocks are ranges of seq.
    """
    asked = requests.filter(F.col(key).isNotNull()).select("seq", "block", key, F.lit(0).alias("event"))
    kept = [c for c in (total, last) if c]
    given = events.join(asked.select(key).distinct(), key, "left_semi").select(
        "seq", "block", key, F.lit(1).alias("event"), *kept)
    rows = asked.unionByName(given, allowMissingColumns=True)
    up_to_here = Window.partitionBy(key, "block").orderBy("seq", "event").rowsBetween(Window.unboundedPreceding, -1)
    blocks_before = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside, whole, before, both = [], [], [], []
    if total:
        inside.append(F.sum(total).over(up_to_here).alias(total))
        whole.append(F.sum(total).alias("_total"))
        before.append(F.sum("_total").over(blocks_before).alias("_total"))
        both.append((F.coalesce(total, F.lit(0)) + F.coalesce("_total", F.lit(0))).alias(total))
    if last:
        inside.append(F.last(last, ignorenulls=True).over(up_to_here).alias(last))
        whole.append(F.max_by(last, F.when(F.col(last).isNotNull(), F.col("seq"))).alias("_last"))
        before.append(F.last("_last", ignorenulls=True).over(blocks_before).alias("_last"))
        both.append(F.coalesce(last, "_last").alias(last))
    inside = rows.select(key, "block", "seq", "event", *inside).filter("event = 0")
    before = rows.groupBy(key, "block").agg(*whole).select(key, "block", *before)
    return inside.join(before, [key, "block"]).select("seq", key, *both)


def resources_before(requests: DataFrame, events: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """seq, and what the stored tables and the events before each request have made of its patient and bed.

    Both are read in one go, as keys of one table.  The stored state counts as an event before all blocks.
    """
    kind = F.col("kind")

    def effect(key: str, total: Column, last: Column) -> Column:
        named = F.struct(F.lit(key).alias("name"), F.col(key).alias("id"))
        return F.struct(named.alias("key"), total.cast("int").alias("total"), last.cast(BED_STATE).alias("last"))

    effects = F.array(effect("patient_id", F.col("stays"), F.lit(None)), effect("bed_id", kind == "admit", F.col("bed")))
    given = events.select("seq", "block", F.inline(effects)).filter("key.id IS NOT NULL")
    for key, stored in (("patient_id", effect("patient_id", F.col("patient_stays"), F.lit(None))),
                        ("bed_id", effect("bed_id", F.coalesce("referenced", F.lit(False)), F.col("stored_bed")))):
        given = given.unionByName(facts[key].select(
            F.lit(STORED).alias("seq"), F.lit(-1).alias("block"), F.inline(F.array(stored))).filter("key.id IS NOT NULL"))
    # Only admissions look at their patient's stays.
    asked = requests.withColumn("patient_id", F.when(kind == "admit", F.col("patient_id"))).select(
        "seq", "block", F.explode(F.array(*(
            F.when(F.col(key).isNotNull(), F.struct(F.lit(key).alias("name"), F.col(key).alias("id"))) for key in ("patient_id", "bed_id")))).alias("key"))
    found = state_before(asked, given, "key", total="total", last="last")

    def total(key: str) -> Column:
        return F.max(F.when(F.col("key.name") == key, F.col("total")))

    return found.groupBy("seq").agg(
        total("patient_id").alias("patient_stays"), total("bed_id").alias("bed_admissions"),
        F.first("last", ignorenulls=True).alias("bed"))


def stored_resources(requests: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """`requests` with the columns that `resources_before` finds if there are no events yet."""
    # A bed that is stored twice must not double its requests.
    beds = facts["bed_id"].groupBy("bed_id").agg(
        F.sum(F.coalesce("referenced", F.lit(False)).cast("int")).alias("bed_admissions"),
        F.first("stored_bed", ignorenulls=True).alias("bed"))
    return requests.join(facts["patient_id"], "patient_id", "left").join(beds, "bed_id", "left")


# --------------------------------------------------------------------------- judging requests

def _with_checks(s: DataFrame) -> DataFrame:
    """Requests with their failing checks, and with the state that they leave their admission and bed in if accepted.

    `first`, `then` and `last` are the first failures of the checks before, between and after those that
    depend on other requests for the same doctor or bed (see `_reason`).  Only what these need goes on.
    """
    kind, bed, admission, stored = F.col("kind"), F.col("bed"), F.col("admission"), F.col("stored_admission")
    no_bed = ~F.coalesce(bed["there"], F.lit(False))
    admit, discharge, adds, removes = (kind == k for k in ("admit", "discharge", "add_bed", "remove_bed"))

    def first_failure(*checks: tuple[str, Column]) -> Column:
        return F.coalesce(*(F.when(fails, name) for name, fails in checks))

    first = first_failure(
        ("malformed", ~F.col("valid")), ("patient_missing", admit & ~F.col("patient_there")),
        ("admission_missing", discharge & admission.isNull()),
        ("bad_status", ((kind == "doctor_status") & F.col("availability_status").isNull())
         | ((kind == "bed_status") & F.col("status").isNull())),
        ("doctor_missing", kind.isin("admit", "doctor_status") & F.col("skilled").isNull()),
        ("bad_bed_type", adds & F.col("bed_type").isNull()), ("duplicate_id", adds & ~no_bed),
        ("ward_missing", adds & ~F.col("ward_there")), ("bed_missing", kind.isin("bed_status", "remove_bed") & no_bed),
        ("bed_occupied", removes & is_value(bed["status"], "Occupied")),
        ("bed_referenced", removes & (F.col("bed_admissions") > 0)))
    then = first_failure(
        ("specialization_not_allowed", admit & ~F.col("skilled")),
        ("patient_already_active", admit & (F.col("patient_stays") > 0)), ("bed_missing", admit & no_bed),
        ("already_discharged", discharge & is_value(admission["status"], "Discharged")))
    last = first_failure(
        ("bed_type_not_allowed", admit & ~bed_type_allowed(F.col("level"), bed["bed_type"])),
        ("duplicate_admission_id", admit & admission.isNotNull()),
        ("date_before_admission", discharge & (F.col("day") < F.to_date(admission["admission_date"]))))
    after = F.struct(
        F.when(adds, True).when(removes, False).otherwise(bed["there"]).alias("there"),
        F.when(adds, F.col("bed_type")).when(~removes, bed["bed_type"]).alias("bed_type"),
        F.when(admit, "Occupied").when(discharge | adds, "Available").otherwise(F.col("status")).alias("status"),
        F.when(adds, F.col("ward_id")).when(~removes, bed["ward_id"]).alias("ward_id")).cast(BED_STATE)
    left = admission.withField("status", F.lit("Discharged")).withField("discharge_date", F.col("day"))
    return s.select(
        "seq", "block", "ts", "clock", "kind", *KEYS, "critical", "s_crit", "rest_ends", "availability_status", "rested",
        first.alias("first"), then.alias("then"), last.alias("last"),
        F.when(admit, 1).when(discharge & is_active(admission["status"]), -1).otherwise(0).alias("stays"),
        (discharge & stored.isNull()).alias("own"),
        F.when(kind == "bed_status", F.coalesce(F.col("status") == "Available", F.lit(False))).otherwise(
            discharge | adds).alias("frees_bed"),
        F.when(discharge, left).alias("admission"), F.when(bed.isNotNull() | adds | removes, after).alias("bed"))


def _reason(resting: Column, free: Column, stay: Column) -> Column:
    """The first failing check of each request, null for those to accept.

    `resting`: whether its doctor rests; `free`: whether its bed is free; `stay`: what has become of the
    admission that it ends, null if the stored tables say.
    """
    kind = F.col("kind")
    minds = (kind == "admit") | ((kind == "doctor_status") & (F.col("availability_status") != "Fatigued"))
    return F.coalesce(
        F.col("first"), F.when(minds & resting, "doctor_fatigued"), F.when(stay == ABSENT, "admission_missing"), F.col("then"),
        F.when((kind == "admit") & ~free, "bed_not_available"), F.when(stay == ENDED, "already_discharged"), F.col("last"))


def _judge(todo: DataFrame, judged: DataFrame | None, events: DataFrame, facts: dict[str, DataFrame],
           late_critical: DataFrame) -> DataFrame:
    """seq, reason, event and mistaken of the requests `todo`, given what the accepted ones in `events` have done.

    `mistaken` has the keys of a request that the walk of its bed took for accepted and that was not, or the reverse.
    """
    kind = F.col("kind")
    if judged is None:
        s = todo.withColumn("admission", F.lit(None).cast(ADMISSION_STATE))
    else:
        s = todo.join(
            state_before(todo.filter(kind.isin("admit", "discharge")), events, "admission_id", last="admission").drop(
                "admission_id"), "seq", "left")
    # What an admission made by the feed has come to is read in the walk of its bed.
    asked_for = F.when(kind == "discharge", F.coalesce("admission", "asked_for")).otherwise(F.col("admission"))
    asked_for = F.when(kind == "discharge", asked_for.withField("status", F.lit("Active")).withField(
        "discharge_date", F.lit(None).cast("date"))).otherwise(asked_for)
    s = s.withColumn("admission", F.when(F.col("stored_admission").isNull(), asked_for).otherwise(
        F.coalesce("admission", "stored_admission"))).drop("asked_for")
    # A discharge acts on its admission's patient, doctor and bed.
    s = cut(s.withColumns({key: F.when(kind == "discharge", F.col("admission")[key]).otherwise(F.col(key))
                           for key in KEYS[1:]}))
    if judged is None:
        s = stored_resources(s, facts).withColumn("rested", F.lit(False))
    else:
        s = s.join(resources_before(s.select("seq", "block", "kind", *KEYS), events, facts), "seq", "left")
        s = s.join(judged.filter("reason = 'doctor_fatigued'").select("seq", F.lit(True).alias("rested")), "seq", "left")
    s = cut(_with_checks(s)).withColumn("ok", _reason(
        F.coalesce("rested", F.lit(False)), F.lit(True), F.lit(None).cast("int")).isNull())
    s = cut(s.join(walk_beds(s, events, facts["bed_id"]), "seq", "left").withColumns({
        "free": F.coalesce("free", F.lit(False)), "stay": F.when(F.col("own"), F.coalesce("stay", F.lit(ABSENT)))}))
    s = s.withColumn("ok", _reason(F.lit(False), F.col("free"), F.col("stay")).isNull())
    s = s.join(walk_doctors(s, events, facts["doctor_id"], late_critical), "seq", "left")
    return _with_events(s.withColumn("reason", _reason(F.coalesce("resting", F.lit(False)), F.col("free"), F.col("stay"))))


def _admitted() -> Column:
    """The admission that a request asks for."""
    return F.struct(F.col("ts").alias("admission_date"), F.lit(None).alias("discharge_date"), F.lit("Active").alias("status"),
                    *KEYS[1:]).cast(ADMISSION_STATE)


def _with_events(s: DataFrame) -> DataFrame:
    kind, tired = F.col("kind"), F.coalesce("tired", F.lit(False))
    status = F.when(kind == "admit", F.when(tired, "Fatigued").otherwise("Busy")).when(
        kind == "discharge", "Available").otherwise(F.col("availability_status"))
    doctor = F.struct(
        status.alias("status"), F.when(tired, F.col("ts") + admissions._hours(admissions.REST_HOURS)).alias("until"),
        ((kind != "doctor_status") & ~tired).alias("keeps_until"), F.when(tired, F.col("rest_ends")).alias("expiry_seq"))
    s = s.withColumns({
        "admission": F.when(kind == "admit", _admitted()).otherwise(F.col("admission")),
        "doctor": F.when(kind.isin("admit", "doctor_status") | ((kind == "discharge") & F.col("frees")), doctor.cast(DOCTOR_STATE)),
    })
    mistaken = F.col("taken") != F.col("reason").isNull()
    return cut(s.select("seq", "reason", F.when(F.col("reason").isNull(), F.struct(*EVENT)).alias("event"),
                        F.when(mistaken, F.struct(*KEYS)).alias("mistaken")))


# --------------------------------------------------------------------------- passes

def _touched(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """name, id, since: the keys of requests whose effect differs, with the first such request."""
    if old is None:
        effects = new.select("seq", F.array("event").alias("effects"))
    else:
        both = new.join(old.select("seq", F.col("event").alias("old")), "seq")
        effects = both.filter(~F.col("event").eqNullSafe(F.col("old"))).select("seq", F.array("event", "old").alias("effects"))
    effects = effects.select("seq", F.explode("effects").alias("event")).filter("event IS NOT NULL")
    keys = effects.select("seq", F.explode(_named_keys("event.")).alias("key")).select("seq", "key.*").unionByName(
        # These are to be judged again themselves.
        new.filter("mistaken IS NOT NULL").select((F.col("seq") - 1).alias("seq"), F.explode(_named_keys("mistaken.")).alias(
            "key")).select("seq", "key.*"))
    return keys.filter("id IS NOT NULL").groupBy("name", "id").agg(F.min("seq").alias("since"))


def _named_keys(prefix: str = "") -> Column:
    return F.array(*(F.struct(F.lit(key).alias("name"), F.col(f"{prefix}{key}").alias("id")) for key in KEYS))


def _affected(requests: DataFrame, events: DataFrame, touched: DataFrame) -> DataFrame:
    """The requests that read a touched key after it changed."""
    made = events.filter("kind = 'admit'").groupBy("admission_id").agg(F.first("admission").alias("made"))
    stay = F.coalesce("stored_admission", "made", "asked_for")
    known = requests.select("seq", "kind", "stored_admission", "asked_for", *KEYS).join(made, "admission_id", "left").select(
        "seq", "admission_id", *(F.when(F.col("kind") == "discharge", stay[key]).otherwise(F.col(key)).alias(key)
                                 for key in KEYS[1:]))
    reads = known.select("seq", F.explode(_named_keys()).alias("key")).select("seq", "key.*")
    # Written first, so that Spark knows how few they are before it joins them.
    again = cut(reads.join(touched, ["name", "id"]).filter("seq > since").select("seq").distinct())
    return requests.join(again, "seq", "left_semi")


def decide(requests: DataFrame, facts: dict[str, DataFrame], late_critical: DataFrame,
           passes: list[int] | None = None) -> DataFrame:
    """seq, reason and event of every request; `passes` gets how many requests each pass took up."""
    todo, judged = requests, None
    nothing = requests.sparkSession.createDataFrame([], f"seq bigint, block int, ts timestamp_ntz, clock timestamp_ntz, "
                                                    f"kind string, {', '.join(f'{key} bigint' for key in KEYS)}, "
                                                    f"critical boolean, stays int, admission {ADMISSION_STATE}, "
                                                    f"bed {BED_STATE}, doctor {DOCTOR_STATE}").filter("false")
    while True:
        if passes is not None:
            passes.append(todo.count())
        events = nothing if judged is None else judged.filter("reason IS NULL").select("seq", "event.*")
        new = _judge(todo, judged, events, facts, late_critical)
        touched = cut(_touched(judged, new))
        judged = new if judged is None else cut(judged.join(new.select("seq"), "seq", "left_anti").unionByName(new))
        if touched.isEmpty():
            return judged
        events = judged.filter("reason IS NULL").select("seq", "event.*")
        todo = cut(_affected(requests, events, touched))
        if todo.isEmpty():
            return judged


# --------------------------------------------------------------------------- resulting tables

def census_tables(t: Tables, events: DataFrame, clocks: DataFrame) -> dict[str, DataFrame]:
    """The admission, bed and doctor tables after the accepted requests."""
    def newest(key: str, state: str) -> DataFrame:
        return events.filter(F.col(key).isNotNull() & F.col(state).isNotNull()).groupBy(key).agg(
            F.max_by(state, "seq").alias(state)).select(key, f"{state}.*")

    admission, bed = newest("admission_id", "admission"), newest("bed_id", "bed")
    return {
        "admission": t.admission.join(admission, "admission_id", "left_anti").unionByName(admission).select(
            *ADMISSION.fieldNames()),
        "bed": t.bed.join(bed, "bed_id", "left_anti").unionByName(bed.filter("there").drop("there")).select(
            *BED.fieldNames()),
        "doctor": _doctors(t, events, clocks),
    }


def _doctors(t: Tables, events: DataFrame, clocks: DataFrame) -> DataFrame:
    """Doctors as the last request leaves them.

    A status is that of the last event that sets one.  A deadline stays until another event
    sets or clears it, or until the rest ends while the doctor is still Fatigued.
    """
    sets = events.filter("doctor IS NOT NULL").select("seq", "clock", "doctor_id", "doctor")
    newest = sets.groupBy("doctor_id").agg(F.max_by("doctor", "seq").alias("newest"))
    resting = sets.filter("NOT doctor.keeps_until").groupBy("doctor_id").agg(
        F.max("seq").alias("since"), F.max_by("doctor", "seq").alias("rest"))
    doctors = t.doctor.join(newest, "doctor_id", "left").join(resting, "doctor_id", "left")
    doctors = doctors.withColumn("rest", F.coalesce("rest", F.struct(
        F.col("availability_status").alias("status"), F.col("fatigued_until").alias("until"),
        F.lit(False).alias("keeps_until"), F.lit(None).alias("expiry_seq")).cast(DOCTOR_STATE)))
    # The next event after the one that set the deadline meets the rest, or the end of the feed does.
    following = sets.join(resting.select("doctor_id", "since"), "doctor_id", "left").filter(
        F.col("since").isNull() | (F.col("seq") > F.col("since"))).groupBy("doctor_id").agg(
        F.min_by(F.struct("seq", "clock"), "seq").alias("next"))
    end = clocks.agg(F.max("ts").alias("end"))  # one row
    d = doctors.join(following, "doctor_id", "left").crossJoin(F.broadcast(end))
    rest = F.col("rest")
    over = is_value(rest["status"], "Fatigued") & admissions._rest_over(
        rest["until"], rest["expiry_seq"], F.coalesce("next.clock", "end"),
        F.coalesce("next.seq", F.lit(admissions.NEVER - 1)))
    status = F.coalesce("newest.status", "availability_status")
    return d.select(
        "doctor_id", "name", "specialization",
        F.when(over & F.col("next").isNull(), "Available").otherwise(status).alias("availability_status"),
        F.when(~over, rest["until"]).alias("fatigued_until")).select(*DOCTOR.fieldNames())


def _stock_and_notices(t: Tables, classified: DataFrame) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """Stock, catalogue and notifications after both feeds, and the outcomes of what changes them."""
    tables, registered = changes.register_inventory(t, commands_of(classified, "register_inventory"))
    tables, registered = {name: cut(rows) for name, rows in tables.items()}, cut(registered)
    created = registered.filter("accepted").select("inventory_id", F.col("seq").alias("since"))
    after = t.replace(**tables)
    moved = cut(stock.movement_outcomes(after, created=created))
    tables |= stock.new_inventory(after, moved)
    alerts = stock.alerts_from_outcomes(moved, after.resource_catalog, after.inventory)
    notices = t.notification.withColumn("seq", F.lit(None).cast("bigint")).unionByName(
        stock.numbered_notifications(alerts, t.notification))
    marks = commands_of(classified, "mark_read").withColumnRenamed("seq", "mark").join(
        notices.select(F.col("notification_id").alias("target_id"), "seq", F.lit(True).alias("there")), "target_id", "left")
    there = F.coalesce(F.col("there") & (F.col("seq").isNull() | (F.col("seq") < F.col("mark"))), F.lit(False))
    marks = cut(marks.select(
        F.col("mark").alias("seq"), "target_id",
        F.when(~F.col("valid"), "malformed").when(~there, "notification_missing").alias("reason")))
    read = marks.filter("reason IS NULL").select(F.col("target_id").alias("notification_id"), F.lit(True).alias("read")).distinct()
    tables["notification"] = notices.join(read, "notification_id", "left").withColumn(
        "is_read", F.coalesce("read", "is_read")).select(*t.notification.columns)
    return tables, [_outcome(registered, "register_inventory"), _outcome(moved, "stock_movement"), _outcome(marks, "mark_read")]


def _outcome(rows: DataFrame, kind: str | None = None) -> DataFrame:
    return rows.select("seq", (F.lit(kind) if kind else F.col("kind")).alias("kind"),
                       F.col("reason").isNull().alias("accepted"), "reason")


def decide_census(t: Tables, classified: DataFrame, clocks: DataFrame, new_patients: DataFrame | None = None,
                  passes: list[int] | None = None) -> DataFrame:
    """seq, kind, reason and event of the requests of the kinds in CENSUS; `new_patients` are registered by the same feed."""
    if new_patients is None:
        new_patients = t.spark.createDataFrame([], "patient_id long, emergency_level string, seq long")
    requests = _census_requests(classified, clocks).join(_patients(t, new_patients), "patient_id", "left")
    requests = requests.join(t.ward.select("ward_id", F.lit(True).alias("ward_there")), "ward_id", "left").withColumns({
        "patient_there": F.coalesce(F.col("since") < F.col("seq"), F.lit(False)), "ward_there": F.coalesce("ward_there", F.lit(False)),
        "critical": is_value("level", "Critical")})
    # `skilled` is null if there is no such doctor.
    doctors = t.doctor.select("doctor_id", "specialization", F.lit(True).alias("doctor_there"))
    requests = requests.join(doctors, "doctor_id", "left").withColumn(
        "skilled", F.when(F.col("doctor_there"), specialization_allowed("level", "specialization"))).drop(
        "specialization", "doctor_there", "since")
    facts = _stored_facts(t)
    requests = _with_stored(t, requests.join(facts["admission_id"], "admission_id", "left"), clocks)
    # Stored admissions of a patient registered only now count from then on.
    late_critical = cut(t.admission.join(new_patients.filter(is_value("emergency_level", "Critical")), "patient_id").select(
        F.lit("admit").alias("kind"), F.lit(True).alias("critical"), "doctor_id", "seq", F.col("admission_date").alias("ts")))
    judged = decide(requests, facts, late_critical, passes)
    return judged.join(requests.select("seq", "kind"), "seq")


def roll_forward(t: Tables, classified: DataFrame, passes: list[int] | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """All changed tables after both feeds, and every request's and movement's outcome: seq, kind, accepted, reason.

    `classified` holds the requests of `requests.classify`, one row per seq; it is read several
    times.  Before each request, malformed ones included, doctors whose rest is over by its
    ts become Available.
    """
    clocks = cut(admissions._clocks(classified))
    commands = commands_of(classified, "register_patient")
    tables, registered = changes.register_patients(t, commands)
    registered = cut(registered)
    new_patients = cut(commands.join(registered.filter("accepted").select("seq"), "seq", "left_semi"))

    judged = decide_census(t, classified, clocks, new_patients, passes)
    events = judged.filter("reason IS NULL").select("seq", "event.*")
    tables |= census_tables(t, events, clocks)

    more, outcomes = _stock_and_notices(t, classified)
    unknown = classified.filter("kind = 'unknown'").select("seq", F.lit("unknown_route").alias("reason"))
    outcomes += [_outcome(registered, "register_patient"), _outcome(unknown, "unknown"),
                 _outcome(judged)]
    out = outcomes[0]
    for rows in outcomes[1:]:
        out = out.unionByName(rows)
    return tables | more, out
