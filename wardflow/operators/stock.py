"""The stock movement feed: per-item ordered application, low-stock alerts and positions.

Stock is not a running sum: a refused use must not affect later movements (from
50, uses of 40, 40 and 10 give accept, refuse, accept), so the quantity is folded
per item in seq order.  Checks that do not depend on the quantity (malformed,
forbidden, missing item, unknown action) are column expressions; only movements
that pass them enter the fold.

Movements are dealt to tasks by ranges of (item, seq), so a busy item is spread over
many tasks.  Each task walks its part of an item's movements from an assumed starting
quantity and notes by how much that start could differ without changing any decision.
The parts of an item are then chained: a part whose true start lies within its margin
is only shifted, and the others are walked again from their new start, until all fit.
Only items that cross a task boundary need this, at most one per boundary, so what the chain
finds is broadcast to the movements.

`mapInPandas` walks sorted Arrow batches and carries one integer per item across batch
boundaries; within a batch, movements are applied a block at a time with a cumulative
sum, stepping singly only at a refusal.  Memory per task is one batch.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.sequence import number_rows
from wardflow.session import cut_packed as cut
from wardflow.sources.tables import Tables

WALKED_SCHEMA = (
    "seq long, ts timestamp_ntz, inventory_id long, part int, action string, amount int, threshold int, start long, "
    "accepted boolean, reason string, held long"
)

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def movement_checks(movements: DataFrame, inventory: DataFrame, created: DataFrame | None = None) -> DataFrame:
    """Distinct movements with the item's stored quantity and threshold and the
    first quantity-independent failure (null when the movement may apply).

    `created` (inventory_id, since) names items of `inventory` that movements before `since` don't find.
    """
    m = movements.dropDuplicates(["seq"])
    items = inventory.groupBy("inventory_id").agg(
        F.first("quantity").alias("q0"), F.first("threshold_level").alias("threshold")
    )
    items = items.withColumn("since", F.lit(None).cast("bigint")) if created is None else items.join(
        created, "inventory_id", "left")
    m = m.join(items.withColumn("_item", F.lit(True)), "inventory_id", "left")
    role = F.coalesce(F.lower(F.col("role")), F.lit("admin"))
    action = F.col("action")
    static = (
        F.when(F.col("inventory_id").isNull() | action.isNull() | F.col("amount").isNull(), "malformed")
        .when(((action == "use") & (role != "doctor")) | ((action == "add") & (role == "doctor")), "forbidden")
        .when(F.col("_item").isNull() | (F.col("seq") < F.col("since")), "item_missing")
        .when(~action.isin("use", "add"), "bad_action")
    )
    return m.withColumn("static_reason", static).drop("_item", "since")


BLOCK = 1024


def _fold_run(q: int, uses, amounts, accepted, reason, held):
    """Apply one item's consecutive movements starting from quantity q; fills the
    output arrays in place (`held` is the quantity that a movement meets) and returns
    the final quantity.

    Movements are taken in blocks: a block's cumulative sum tells at once whether
    every movement in it would pass; only at the first refusal does the walk take
    a single step and resume after it.
    """
    n = len(amounts)
    delta = np.where(uses, -amounts, amounts)
    i = 0
    while i < n:
        j = min(n, i + BLOCK)
        d = delta[i:j]
        after = q + np.cumsum(d)
        before = after - d
        bad = (uses[i:j] & (before < amounts[i:j])) | (after < 0) | (after > INT32_MAX)
        k = int(np.argmax(bad)) if bad.any() else j - i
        if k:
            accepted[i:i + k] = True
            held[i:i + k] = before[:k]
            q = int(after[k - 1])
        i += k
        if i < j:
            a = int(amounts[i])
            held[i] = q
            if uses[i] and q < a:
                reason[i] = "insufficient_stock"
            elif (q - a if uses[i] else q + a) < 0:
                reason[i] = "negative_result"
            else:
                reason[i] = "quantity_overflow"
            i += 1
    return q


def _walk(batches):
    """Walk movements sorted by (part, inventory_id, seq), carrying the quantity across
    batch boundaries; each item's movements in a part begin at their `start`."""
    current, q = None, 0
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        items, parts = pdf["inventory_id"].to_numpy(), pdf["part"].to_numpy()
        uses = (pdf["action"] == "use").to_numpy()
        amounts = pdf["amount"].to_numpy().astype(np.int64)
        accepted, reason, held = np.zeros(n, dtype=bool), np.empty(n, dtype=object), np.zeros(n, dtype=np.int64)
        firsts = np.flatnonzero(np.r_[True, (items[1:] != items[:-1]) | (parts[1:] != parts[:-1])])
        for i, j in zip(firsts, np.r_[firsts[1:], n]):
            if (parts[i], items[i]) != current:
                current, q = (parts[i], items[i]), int(pdf["start"].iloc[i])
            q = _fold_run(q, uses[i:j], amounts[i:j], accepted[i:j], reason[i:j], held[i:j])
        yield pdf.assign(threshold=pdf["threshold"].astype("Int32"), accepted=accepted, reason=reason, held=held)


def _after() -> Column:
    """The quantity that a movement would leave."""
    amount = F.col("amount").cast("bigint")
    return F.col("held") + F.when(F.col("action") == "use", -amount).otherwise(amount)


def _split_items(walked: DataFrame) -> list:
    """The parts of items that lie in several parts, in order: start, end, and the range
    [low, high] by which the start may differ without changing a decision."""
    why, after = F.col("reason"), _after()
    low = F.when(F.col("accepted"), -after).when(why == "quantity_overflow", INT32_MAX + 1 - after)
    high = (F.when(F.col("accepted"), INT32_MAX - after)
            .when(why == "insufficient_stock", F.col("amount") - F.col("held") - 1)
            .when(why == "negative_result", -after - 1))
    last = F.when(F.col("accepted"), after).otherwise(F.col("held"))
    parts = walked.groupBy("inventory_id", "part").agg(
        F.first("start").alias("start"), F.max_by(last, "seq").alias("end"),
        F.coalesce(F.max(low), F.lit(-(2**62))).alias("low"), F.coalesce(F.min(high), F.lit(2**62)).alias("high"))
    split = parts.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("inventory_id")
    return parts.join(split, "inventory_id", "left_semi").orderBy("inventory_id", "part").collect()


def _chain(parts: list) -> tuple[list, list]:
    """(inventory_id, part, shift) of parts that fit their true start, and (inventory_id,
    part, start) of those to be walked again."""
    shifts, again = [], []
    for item, rows in groupby(parts, key=lambda r: r.inventory_id):
        q = None
        for r in rows:
            shift = 0 if q is None else q - r.start
            if r.low <= shift <= r.high:
                shifts.append((item, r.part, shift))
                q = r.end + shift
            else:
                again.append((item, r.part, q))
                q = r.end
    return shifts, again


def fold_movements(checked: DataFrame) -> DataFrame:
    """Apply quantity-dependent checks in seq order per item (see module doc): seq, ts,
    inventory_id, accepted, reason, old_quantity, new_quantity, threshold."""
    spark = checked.sparkSession
    columns = ["seq", "ts", "inventory_id", "part", "action", "amount", "threshold", "start"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    live = checked.filter(F.col("static_reason").isNull()).repartitionByRange(tasks, "inventory_id", "seq")
    live = live.withColumns({"part": F.spark_partition_id(), "start": F.col("q0").cast("bigint")})
    walked = cut(live.select(*columns).sortWithinPartitions("inventory_id", "seq").mapInPandas(_walk, WALKED_SCHEMA))
    shifts, again = _chain(_split_items(walked))
    while again:
        starts = F.broadcast(spark.createDataFrame(again, "inventory_id long, part int, new_start long"))
        redo = walked.join(starts, ["inventory_id", "part"]).withColumn("start", F.col("new_start")).select(*columns)
        redo = redo.repartition(tasks, "part", "inventory_id").sortWithinPartitions("part", "inventory_id", "seq")
        walked = cut(walked.join(starts, ["inventory_id", "part"], "left_anti").select(*walked.columns).unionByName(
            redo.mapInPandas(_walk, WALKED_SCHEMA)))
        shifts, again = _chain(_split_items(walked))
    moved = F.broadcast(spark.createDataFrame(shifts, "inventory_id long, part int, shift long").filter("shift != 0"))
    shift = F.coalesce("shift", F.lit(0))
    return walked.join(moved, ["inventory_id", "part"], "left").select(
        "seq", "ts", "inventory_id", "accepted", "reason",
        F.when(F.col("accepted"), F.col("held") + shift).cast("int").alias("old_quantity"),
        F.when(F.col("accepted"), _after() + shift).cast("int").alias("new_quantity"), "threshold")


def movement_outcomes(t: Tables, movements: DataFrame | None = None, created: DataFrame | None = None) -> DataFrame:
    """Every distinct movement: seq, ts, inventory_id, accepted, reason, old_quantity,
    new_quantity, threshold (old/new are null when refused).  For `created` see `movement_checks`."""
    movements = t.stock_movement if movements is None else movements
    checked = cut(movement_checks(movements, t.inventory, created).drop("role", "username"))
    refused = checked.filter(F.col("static_reason").isNotNull()).select(
        "seq", "ts", "inventory_id", F.lit(False).alias("accepted"), F.col("static_reason").alias("reason"),
        F.lit(None).cast("int").alias("old_quantity"), F.lit(None).cast("int").alias("new_quantity"), "threshold")
    return fold_movements(checked).unionByName(refused)


def apply_stock_movements(t: Tables, movements: DataFrame | None = None):
    """Outcomes (seq, inventory_id, accepted, reason, new_quantity) and the new
    inventory table."""
    out = movement_outcomes(t, movements)
    return new_inventory(t, out), out.select("seq", "inventory_id", "accepted", "reason", "new_quantity")


def _final_quantities(out: DataFrame) -> DataFrame:
    return out.filter("accepted").groupBy("inventory_id").agg(
        F.max_by("new_quantity", "seq").alias("quantity_after")
    )


def new_inventory(t: Tables, out: DataFrame) -> dict:
    final = _final_quantities(out)
    inv = t.inventory.join(final, "inventory_id", "left").select(
        "inventory_id",
        F.coalesce("quantity_after", "quantity").alias("quantity"),
        "threshold_level",
        "hospital_id",
        "resource_id",
    )
    return {"inventory": inv}


def alerts_from_outcomes(out: DataFrame, resource_catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """Low-stock alerts: accepted movements that take an item from above its
    threshold to at or below it.  Items whose resource is missing raise none."""
    names = inventory.select("inventory_id", "resource_id").dropDuplicates(["inventory_id"]).join(
        resource_catalog.dropDuplicates(["resource_id"]), "resource_id"
    )
    hits = out.filter(
        F.col("accepted") & (F.col("new_quantity") <= F.col("threshold")) & (F.col("old_quantity") > F.col("threshold"))
    )
    return hits.join(names, "inventory_id").select(
        "seq",
        "inventory_id",
        F.concat(
            F.lit('Low Stock Alert: "'),
            F.col("resource_name"),
            F.lit('" is at '),
            F.col("new_quantity").cast("string"),
            F.lit(" (Threshold: "),
            F.col("threshold").cast("string"),
            F.lit(")"),
        ).alias("message"),
        F.lit("Critical").alias("type"),
        F.lit(False).alias("is_read"),
        F.col("ts").alias("created_at"),
    )


def low_stock_alerts(t: Tables, movements: DataFrame | None = None) -> DataFrame:
    """One Critical notification per threshold crossing in the movement feed."""
    return alerts_from_outcomes(movement_outcomes(t, movements), t.resource_catalog, t.inventory)


def append_alerts(notification: DataFrame, alerts: DataFrame) -> DataFrame:
    """The notification table with the alerts appended (ids are the movements' seq)."""
    return notification.unionByName(alert_notifications(alerts))


def alert_notifications(alerts: DataFrame) -> DataFrame:
    """Alerts as rows of the notification table."""
    return alerts.select(F.col("seq").alias("notification_id"), "message", "type", "is_read", "created_at")


def numbered_notifications(alerts: DataFrame, notification: DataFrame) -> DataFrame:
    """Alerts as rows of the notification table, numbered in seq order after its largest id; their seq is kept."""
    top = notification.agg(F.coalesce(F.max("notification_id"), F.lit(0)).alias("top"))  # one row
    return number_rows(alerts, ["seq"]).crossJoin(F.broadcast(top)).select(
        (F.col("top") + F.col("n")).alias("notification_id"), "message", "type", "is_read", "created_at", "seq")


def stock_positions(t: Tables, movements: DataFrame | None = None):
    """Per stock row: quantity before and after the feed, accepted and refused
    movement counts, and the new low-stock flag.  Returns (tables, positions)."""
    out = movement_outcomes(t, movements)
    counts = out.filter(F.col("inventory_id").isNotNull()).groupBy("inventory_id").agg(
        F.sum(F.col("accepted").cast("long")).alias("accepted"),
        F.sum((~F.col("accepted")).cast("long")).alias("rejected"),
        F.max_by(F.when(F.col("accepted"), F.col("new_quantity")), F.when(F.col("accepted"), F.col("seq"))).alias(
            "last_q"
        ),
    )
    pos = t.inventory.join(counts, "inventory_id", "left").select(
        "inventory_id",
        F.col("quantity").alias("quantity_before"),
        F.coalesce("last_q", "quantity").alias("quantity_after"),
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        "threshold_level",
        "hospital_id",
        "resource_id",
    )
    pos = cut(pos)  # one row per stock row, read for both results
    positions = pos.select(
        "inventory_id", "quantity_before", "quantity_after", "accepted", "rejected",
        (F.col("quantity_after") < F.col("threshold_level")).alias("low_stock"),
    )
    inventory = pos.select(
        "inventory_id", F.col("quantity_after").alias("quantity"), "threshold_level", "hospital_id", "resource_id"
    )
    return {"inventory": inventory}, positions
