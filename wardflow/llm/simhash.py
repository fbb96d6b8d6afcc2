"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.components import components
from wardflow.llm.rows import ID, ROW, TEXT_HASH, addressed, packed
from wardflow.session import cut

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
#: Fingerprints are compared if they agree in all but MAX_BITS of so many blocks of bits.
BLOCKS = 6
#: Fingerprints of one bucket that are compared by one task with each other or with as many others.
BUCKET = 8192
#: Comparisons of one fingerprint with 64 others that are made at a time.
TOGETHER = 1 << 14
U64 = np.uint64

_hash = partial(xxhash.xxh64_intdigest, seed=SEED)


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The bits that over half of the text's shingle hashes have set; 0 without words."""
    found = text.encode().lower().split()
    joined = b" ".join(found)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in found)]
    starts = [0, *(e + 1 for e in ends)]
    slices = zip(starts, ends[words - 1 :] or ends[-1:], strict=False)
    hashes = np.fromiter((_hash(joined[a:b]) for a, b in slices), "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches):
    for batch in batches:
        row, text_hash, doc_id, texts = batch.columns
        prints = np.array([fingerprint(t or "") for t in texts.to_pylist()], U64).view(np.int64)
        yield pa.RecordBatch.from_arrays([row, text_hash, doc_id, pa.array(prints)], [*ROW, "doc_id", "print"])


def near(prints: np.ndarray, groups: np.ndarray, radius: int = MAX_BITS) -> np.ndarray:
    """For fingerprints ordered by group, the position of one that each is linked to.

    Two of a group are linked if a chain of its fingerprints joins them in which
    neighbours differ in `radius` bits at most; all of a chain get the same position.
    The fingerprints of a group stand side by side in blocks of 64, a word for each of
    their bits.  One fingerprint is compared with a block by adding up the differing bits
    of all 64 in bitwise counters, and leaves the block once no sum is within the radius.
    """
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    size = np.diff(np.r_[first, len(prints)])
    blocks = -(-size // 64)
    block_start = np.concatenate([np.arange(b) * 64 + f for f, b in zip(first, blocks, strict=True)])
    block_end = np.minimum(block_start + 64, np.repeat(first + size, blocks))
    lanes = block_start[:, None] + np.arange(64)
    there = lanes < block_end[:, None]
    values = np.where(there, prints[np.minimum(lanes, len(prints) - 1)], U64(0))
    planes = np.empty((64, len(block_start)), U64)
    for bit in range(64):
        ones = ((values >> U64(bit)) & U64(1)).astype(np.uint8)
        planes[bit] = np.packbits(ones, axis=1, bitorder="little").view("<u8")[:, 0]
    absent = ~np.packbits(there, axis=1, bitorder="little").view("<u8")[:, 0]

    label = np.arange(len(prints))
    group_blocks = np.repeat(blocks, size)
    block_of = np.repeat(np.cumsum(blocks) - blocks, size)
    tasks = np.cumsum(group_blocks)
    for at in range(0, int(tasks[-1]), TOGETHER):
        task = np.arange(at, min(at + TOGETHER, int(tasks[-1])))
        query = np.searchsorted(tasks, task, side="right")
        block = block_of[query] + task - (tasks[query] - group_blocks[query])
        later = block_end[block] > query + 1  # each pair once
        query, block = query[later], block[later]
        over = absent[block].copy()
        counters = np.zeros(((radius + 8).bit_length(), len(query)), U64)
        for bit in range(64):
            carry = planes[bit, block] ^ (U64(0) - ((prints[query] >> U64(bit)) & U64(1)))
            for counter in counters:
                counter ^= carry
                carry &= ~counter
            if bit % 8 == 7:
                over |= _exceeds(counters, radius)
                open_ = over != ~U64(0)
                query, block, over, counters = query[open_], block[open_], over[open_], counters[:, open_]
        hits = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, lane = np.nonzero(hits)
        a, b = query[which], block_start[block[which]] + lane
        _join(label, a[a < b], b[a < b])
    return label


def _exceeds(counters: np.ndarray, radius: int) -> np.ndarray:
    """Where the number that the counters' bits make up is above `radius`."""
    above, same = U64(0), ~U64(0)
    for place in range(len(counters) - 1, -1, -1):
        if radius >> place & 1:
            same = same & counters[place]
        else:
            above = above | (same & counters[place])
            same = same & ~counters[place]
    return above


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives everything joined by the pairs the smallest label among it."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label[:] = label[label]


def _link(batches):
    """Batches ordered by bucket: links every fingerprint to one of its chain."""

    def links(prints, groups):
        label = near(prints.view(U64), groups)
        tied = label != np.arange(len(label))
        return pa.RecordBatch.from_arrays([pa.array(prints[tied]), pa.array(prints[label[tied]])], ["a", "b"])

    prints = groups = np.empty(0, np.int64)
    for batch in batches:
        groups = np.concatenate((groups, batch.column("bucket").to_numpy()))
        prints = np.concatenate((prints, batch.column("print").to_numpy()))
        whole = np.searchsorted(groups, groups[-1]) if len(groups) else 0
        if whole:
            yield links(prints[:whole], groups[:whole])
            prints, groups = prints[whole:], groups[whole:]
    if len(prints):
        yield links(prints, groups)


def _masks(blocks: int, radius: int) -> list[int]:
    """Of every choice of blocks that can be free of differences, the bits as a signed number."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [m - 2**64 if m >> 63 else m for m in (sum(c) for c in combinations(bits, blocks - radius))]


def near_duplicates(docs: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Fingerprint and component of every row of `docs` (doc_id, text).

    Fingerprints that differ in MAX_BITS bits at most are linked.  Such a pair agrees in
    `blocks` - MAX_BITS blocks of bits, so every link lies in a bucket of fingerprints
    equal there; more blocks make smaller buckets and more copies of each fingerprint.
    Equal fingerprints are compared once.  Large buckets are dealt out in parts, each
    pair of parts to a task.  Returns the row's address, doc_id, print (the fingerprint
    as a signed number), component_id (the smallest doc_id that links lead to) and
    first (the address of one row of the component).  Null and empty texts have
    fingerprint 0; null ids never name a component unless it has no others; an empty table gives
    no rows.
    """
    texts = addressed(docs.select(F.col("doc_id").cast("long"), "text"))
    rows = cut(texts.select(*ROW, "doc_id", "text").mapInArrow(_fingerprints, f"{ID} long, {TEXT_HASH} long, doc_id long, print long"))
    different = rows.groupBy("print").agg(F.min("doc_id").alias("low"), F.min(F.struct(*ROW)).alias("row"))
    keys = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(_masks(blocks, MAX_BITS))]
    buckets = different.select("print", F.explode(F.array(*keys)).alias("key"))
    shared = buckets.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / BUCKET).alias("parts"))
    own = F.pmod(F.xxhash64("print"), "parts")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = buckets.join(shared, "key").select("print", "key", own.alias("own"), other.alias("other")).select(
        "print", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
    links = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_link, "a long, b long")
    roots = components(links).withColumnRenamed("node", "print")
    grouped = different.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = grouped.groupBy("root").agg(F.min("low").alias("component_id"), F.min("row").alias("first"))
    return rows.join(grouped.select("print", "root").join(named, "root").drop("root"), "print")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near-duplicates: one row of each component, all columns kept."""
    first = near_duplicates(docs).select("first.*").distinct()
    return packed(docs).join(first, ROW, "left_semi").dropDuplicates(ROW).select("_row.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the component of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
