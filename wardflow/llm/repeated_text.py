"""Removal of long byte strings that occur more than once in a corpus.

Every string of `length` bytes is named by the k-gram in it with the smallest hash,
which is the same wherever the string occurs.  Neighbouring strings with the same
k-gram form a cell: they all contain the cell's core, so equal strings can only lie
in cells with equal cores.  Cells whose core occurs once end there.  Cells that are
equal as a whole repeat as a whole.  The strings of the others are compared by a
suffix array over all different cells of a core, in which the core is one symbol.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.rolling import U64, SliceHashes, mixed
from wardflow.llm.rows import ID, ROW, TEXT_HASH, addressed
from wardflow.llm.suffix_array import suffix_array
from wardflow.session import cut

LENGTH = 400
#: Bytes of the k-grams that name strings; strings named from one cell.
GRAM, CELL = 24, 120
#: Strings looked at together in a long text, which bounds memory.
PIECE = 1 << 19
#: Different cells of one core sorted by one task; those of larger cores are compared by string.
CORE_LIMIT = 5000
CORE, SEPARATOR = "Ā", "ā"

_CELLS = f"core long, cell long, {ID} long, {TEXT_HASH} long, first long, last long, core_at long"


def _cells(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Of each cell of a text: hashes of core and cell, first and last start, start of the core."""
    width = length - GRAM + 1
    for at in range(0, len(data) - length + 1, PIECE):
        piece = data[at : at + PIECE + length - 1]
        hashes = SliceHashes(piece, 1)
        grams = hashes.grams(GRAM)
        low = (grams & ~U64(0xFFFFFF)) | np.arange(len(grams), dtype=U64)
        span = 1
        while span * 2 <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if span < width:
            low = np.minimum(low[: len(low) - width + span], low[width - span :])
        gram_at = (low & U64(0xFFFFFF)).astype(np.int64)
        start = np.arange(len(gram_at))
        part = (gram_at - start) // CELL
        new = np.flatnonzero((gram_at[1:] != gram_at[:-1]) | (part[1:] != part[:-1])) + 1
        first = np.concatenate(([0], new))
        last = np.concatenate((new, [len(start)])) - 1
        part = part[first]
        core_at = gram_at[first] - part * CELL
        core = hashes.of(core_at, core_at + length - CELL + 1) + mixed(part.astype(U64) + U64(7))
        whole = SliceHashes(piece, 2).of(first, last + length)
        whole = mixed(whole + mixed(((core_at - first) * CELL + last - first).astype(U64)))
        yield core.view(np.int64), whole.view(np.int64), first + at, last + at, core_at + at


def _find_cells(length: int):
    def run(batches):
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
            out: list[list[np.ndarray]] = [[] for _ in range(7)]
            held = 0
            for row, text_hash, text in rows:
                data = np.frombuffer((text or "").encode(), np.uint8)
                for core, cell, first, last, core_at in _cells(data, length) if len(data) >= length else ():
                    of_row = np.full(len(core), row), np.full(len(core), text_hash)
                    for column, values in zip(out, (core, cell, *of_row, first, last, core_at), strict=True):
                        column.append(values)
                    held += len(core)
                if held >= 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], _names(_CELLS))
                    out, held = [[] for _ in range(7)], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], _names(_CELLS))

    return run


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def _edges(length: int):
    """Of each cell, the bytes on either side of its core."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                data = row["text"].encode()
                out = {"core": [], "cell": [], "left": [], "right": []}
                for x in row["cells"]:
                    out["core"].append(x["core"])
                    out["cell"].append(x["cell"])
                    out["left"].append(data[x["first"] : x["core_at"]])
                    out["right"].append(data[x["core_at"] + length - CELL + 1 : x["last"] + length])
                yield pa.RecordBatch.from_pydict(out, pa.schema(
                    [("core", pa.int64()), ("cell", pa.int64()), ("left", pa.binary()), ("right", pa.binary())]))

    return run


def repeated_starts(cells: list[tuple[bytes, bytes]]) -> list[list[int]]:
    """Of each cell (the bytes before and after a shared core), which strings of CELL
    symbols around the core start in another cell too, counted from the cell's start."""
    texts = [left.decode("latin-1") + CORE + right.decode("latin-1") for left, right in cells]
    joined = SEPARATOR.join(texts)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    begin = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    found: list[set[int]] = [set() for _ in cells]
    before, string = -1, ""
    for at in suffix_array(joined):
        own = int(owner[at])
        if at - begin[own] + CELL > len(texts[own]):
            continue
        now = joined[at : at + CELL]
        if now == string:
            for x in (before, at):
                found[owner[x]].add(int(x - begin[owner[x]]))
        before, string = at, now
    return [sorted(x) for x in found]


def _runs(starts: list[int]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for s in starts:
        if out and s == out[-1][1] + 1:
            out[-1] = out[-1][0], s
        else:
            out.append((s, s))
    return out


def _sort_cores(batches):
    """Batches ordered by core: compares the cells of each core."""
    held, core = [], None
    out = {"core": [], "cell": [], "from": [], "to": []}

    def settle():
        for (_, cell, _, _), starts in zip(held, repeated_starts([x[2:] for x in held]), strict=True):
            for a, b in _runs(starts):
                for name, value in (("core", core), ("cell", cell), ("from", a), ("to", b)):
                    out[name].append(value)

    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if row[0] != core:
                if len(held) > 1:
                    settle()
                held, core = [], row[0]
            held.append(row)
        if out["core"]:
            yield pa.RecordBatch.from_pydict(out)
            out = {k: [] for k in out}
    if len(held) > 1:
        settle()
    if out["core"]:
        yield pa.RecordBatch.from_pydict(out)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Row address, first, last: the starts of repeated strings, as ranges."""
    spark = docs.sparkSession
    texts = addressed(docs.select("doc_id", "text"))
    cells = cut(texts.select(*ROW, "text").mapInArrow(_find_cells(length), _CELLS))
    cores = cells.groupBy("core").agg(F.count("*").alias("n"), (F.min("cell") != F.max("cell")).alias("differ"))
    shared = cut(cells.join(cores.where("n > 1").drop("n"), "core"))

    different = shared.where("differ").groupBy("core", "cell").agg(
        F.count("*").alias("n"), F.min(F.struct(*ROW, "first", "last", "core_at")).alias("at"))
    different = cut(different)
    chosen = different.select(F.col(f"at.{ID}"), F.col(f"at.{TEXT_HASH}"), F.struct("core", "cell", "at.first", "at.last", "at.core_at").alias("x"))
    edges = cut(
        texts.dropDuplicates(ROW).join(chosen.groupBy(*ROW).agg(F.collect_list("x").alias("cells")), ROW)
        .select("text", "cells").mapInArrow(_edges(length), "core long, cell long, left binary, right binary"))
    sizes = edges.groupBy("core").count()
    small = edges.join(sizes.where(F.col("count") <= CORE_LIMIT).select("core"), "core")
    sorted_ = (small.select("core", "cell", "left", "right").repartition("core").sortWithinPartitions("core")
               .mapInArrow(_sort_cores, "core long, cell long, from long, to long"))
    # Strings around a very common core: one row each, equal ones meet in a count.
    large = edges.join(sizes.where(F.col("count") > CORE_LIMIT).select("core"), "core")
    strings = large.withColumn("from", F.explode(F.sequence(
        F.lit(0), F.least(F.length("left"), F.length("left") + F.length("right") + 1 - CELL)))).select(
        "core", "cell", "from", F.expr("substring(left, from + 1)").alias("l"),
        F.expr(f"substring(right, 1, {CELL - 1} - (length(left) - from))").alias("r"))
    string = [F.col("core"), F.xxhash64("l", "r").alias("h"), F.length("l").alias("l")]
    common = strings.groupBy(*string).count().where("count > 1").drop("count")
    counted = strings.select("cell", "from", *string).join(common, ["core", "h", "l"]).select(
        "core", "cell", F.col("from").cast("long"), F.col("from").cast("long").alias("to"))
    copies = different.where("n > 1").select("core", "cell", F.lit(0).cast("long").alias("from"), F.expr("at.last - at.first").alias("to"))
    repeated = sorted_.unionByName(counted).unionByName(copies)
    mixed_ = shared.where("differ").join(repeated, ["core", "cell"]).select(
        *ROW, (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last"))
    return shared.where("not differ").select(*ROW, "first", "last").unionByName(mixed_)


_KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _remove(length: int, with_text: bool):
    def run(batches):
        for batch in batches:
            out = {k: [] for k in _names(_KEPT)}
            for doc_id, text, spans in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                data = (text or "").encode()
                kept, end, removed, runs = [], 0, 0, 0
                for x in sorted(spans or (), key=lambda x: x["first"]):
                    first, last = x["first"], x["last"] + length
                    if first > end or not runs:
                        kept.append(data[end:first])
                        runs += 1
                        end = first
                    removed += max(0, last - end)
                    end = max(end, last)
                rest = b"".join([*kept, data[end:]])
                values = doc_id, len(data), removed, runs, hashlib.sha256(rest).hexdigest(), rest if with_text else None
                for column, value in zip(out.values(), values, strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_pydict(out, pa.schema([
                ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                ("kept_sha256", pa.string()), ("kept", pa.binary())]))

    return run


def remove_repeated_text(docs: DataFrame, length: int = LENGTH, with_text: bool = True) -> DataFrame:
    """Removes every byte that a string of `length` bytes covers which also starts elsewhere.

    `docs` has doc_id and text; other columns are ignored.  Strings are judged on the
    texts as given, so every copy goes, the first one too; they never cross texts.
    Returns a row per row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and, with `with_text`, kept: the remaining bytes.  A null text counts as
    empty; texts shorter than `length` stay whole; a row that is there twice repeats
    itself; rows with a null doc_id are treated like others; an empty table gives none.
    """
    spans = repeated_spans(docs, length).groupBy(*ROW).agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return (addressed(docs.select(F.col("doc_id").cast("long"), "text")).join(spans, ROW, "left")
            .select("doc_id", "text", "spans").mapInArrow(_remove(length, with_text), _KEPT))


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated text leaves of every document."""
    return remove_repeated_text(spark.read.parquet(f"{folder}/documents.parquet"), with_text=False).drop("kept")
