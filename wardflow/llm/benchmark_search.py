"""Finds benchmark items inside documents by MinHash containment search."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.rolling import U64, SliceHashes

SHINGLE_WORDS, CONTAINED = 5, 0.8
#: Bytes of benchmark text that are sent to every task at once; a larger benchmark takes several passes.
PASS_BYTES = 16_000_000
#: Documents are hashed in parts of so many words, which bounds memory.
PART = 1 << 18

_BREAKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_FILTER_BITS = 20


def words(text: str) -> list[bytes]:
    """Lower-case words; ASCII punctuation separates them."""
    return text.lower().encode().translate(_BREAKS).split()


def shingle_hashes(found: list[bytes]) -> np.ndarray:
    """Of every run of SHINGLE_WORDS words."""
    if len(found) < SHINGLE_WORDS:
        return np.empty(0, U64)
    data = np.frombuffer(b" ".join(found), np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))
    starts = np.append(0, ends[:-1] + 1)
    return SliceHashes(data, 4).of(starts[: 1 - SHINGLE_WORDS], ends[SHINGLE_WORDS - 1 :])


def shingles(found: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(*(found[i:] for i in range(SHINGLE_WORDS)), strict=False))


class Item(NamedTuple):
    item_id: int
    shingles: set[tuple[bytes, ...]]


class SizeClass(NamedTuple):
    """Items of similar size, by each hash of their sketches."""

    least: int
    items: dict[int, list[Item]]


class Searcher:
    """Items in classes by their number of shingles, the largest at most twice the smallest.

    An item's sketch is its smallest shingle hashes.  There are more of them than
    shingles of the largest item in the class that a match can lack, so a document
    that contains enough of an item has a hash of its sketch, however long it is.
    Documents with fewer shingles than a class asks for are not looked up in it.
    The words of an item too short for a shingle are its only one, looked up as they are.
    """

    def __init__(self, items: list[tuple[int, str]], contained: float = CONTAINED):
        self.contained = contained
        self.classes: dict[int, SizeClass] = {}
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.short: dict[tuple[bytes, ...], list[int]] = {}
        for item_id, text in items:
            found = words(text or "")
            if own := shingles(found):
                number = (len(own) - 1).bit_length()
                size_class = self.classes.setdefault(number, SizeClass(math.ceil(contained * ((1 << number >> 1) + (number > 0))), {}))
                sketch = np.unique(shingle_hashes(found))[: math.floor((1 - contained) * (1 << number) + 1e-9) + 1]
                self.filter[sketch >> U64(64 - _FILTER_BITS)] = True
                item = Item(item_id, own)
                for value in sketch.tolist():
                    size_class.items.setdefault(value, []).append(item)
            elif found:
                self.short.setdefault(tuple(found), []).append(item_id)
        self.short_sizes = {len(x) for x in self.short}

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """The items in a text: id, shingles found, shingles of the item."""
        found = words(text)
        hits: set[int] = set()
        for at in range(0, len(found), PART):
            hashes = shingle_hashes(found[at : at + PART + SHINGLE_WORDS - 1])
            hits.update(hashes[self.filter[hashes >> U64(64 - _FILTER_BITS)]].tolist())
        candidates = {
            id(item): item for c in self.classes.values() if len(found) - SHINGLE_WORDS + 1 >= c.least
            for h in hits for item in c.items.get(h, ())}
        own = shingles(found) if candidates else set()
        matches = ((i.item_id, len(i.shingles & own), len(i.shingles)) for i in candidates.values())
        short = {run for n in self.short_sizes for run in zip(*(found[i:] for i in range(n)), strict=False) if run in self.short}
        return [m for m in matches if m[1] >= self.contained * m[2] - 1e-9] + [(i, 1, 1) for run in short for i in self.short[run]]


def _searchers(benchmark: DataFrame):
    """A broadcast searcher for each pass over the documents."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        yield benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in part.collect()])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which rows of `benchmark` (item_id, text) the rows of `docs` (doc_id, text) contain.

    A document contains an item if it has 80 percent of the item's different shingles
    of five words, wherever they stand; a shorter item is one shingle.  Returns a row for
    each pair: doc_id, item_id, n_found, n_shingles.  Texts that are null or have no words match nothing;
    repeated rows match each for itself, null ids are kept; empty tables give no rows.
    """

    def search(items):
        def run(batches):
            searcher = Searcher(items.value)
            for batch in batches:
                out = [(d, *m) for d, t in zip(*(c.to_pylist() for c in batch.columns), strict=True) for m in searcher.find(t or "")]
                columns = zip(*out, strict=True) if out else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "n_found", "n_shingles"])

        return run

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = [texts.mapInArrow(search(s), "doc_id long, item_id long, n_found long, n_shingles long") for s in _searchers(benchmark)]
    result = found[0]
    for other in found[1:]:
        result = result.union(other)
    return result


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that contain no item of `benchmark`; all columns stay."""

    def clean(items):
        def run(batches):
            searcher = Searcher(items.value)
            for batch in batches:
                yield batch.filter(pa.array([not searcher.find(t or "") for t in batch.column("text").to_pylist()], pa.bool_()))

        return run

    for items in _searchers(benchmark):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
