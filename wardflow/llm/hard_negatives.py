"""Hard negatives for contrastive training: vectors of another label that score almost as high as a positive.

All scores are exact integer inner products, found by the method of the four Russians.  For
every eight dimensions an anchor gets a table of the sums of all 256 subsets of its
components.  Candidates are stored as bit planes: a byte holds one binary digit of eight
components, and picks the sum of just those anchor components that it multiplies.  Adding
up the picks plane by plane, doubling in between, gives the inner product.

Anchors are a share of all vectors, so they are taken in blocks of bounded size.  A pass over
the packed candidates scores one block against all of them; each task keeps only the best
few of every anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.sequence import number_rows
from wardflow.session import cut

POSITIVES, NEGATIVES = 5, 5
#: A negative's score in hundredths of the positive's: from LOW to all of it.
LOW = 80
#: Components are scaled by this and rounded down; beyond LARGEST they count as that.
SCALE, LARGEST = 256, 2**19 - 1
#: Components of all anchors of one pass; their tables take 256 times as many bytes in each task.
PASS_COMPONENTS = 1 << 18
#: Anchors that are scored together with a block of candidates, and the candidates of a block.
TOGETHER, BLOCK = 128, 1024
#: Below every score: vectors of up to 4,096 dimensions stay under 2**50.
NONE = -(2**51)

PACKED = "ids binary, labels binary, groups long, planes binary"


# --------------------------------------------------------------------------- bit planes

def planes(vectors: np.ndarray) -> np.ndarray:
    """The components' binary digits, highest first, by eight dimensions: bytes [plane, group, vector].

    The highest plane has the signs: it counts as minus its place value.
    """
    digits = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    groups = -(-vectors.shape[1] // 8)
    bits = (vectors.T[None] >> np.arange(digits - 1, -1, -1)[:, None, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=1, bitorder="little").reshape(digits, groups, len(vectors))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """[group, byte, anchor]: the sum of the anchor's components whose bits the byte has set."""
    groups = -(-anchors.shape[1] // 8)
    parts = np.zeros((groups * 8, len(anchors)), np.int64)
    parts[: anchors.shape[1]] = anchors.T
    tables = np.zeros((groups, 256, len(anchors)), np.int64)
    for bit in range(8):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + parts[bit::8, None]
    return tables


def scores(tables: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """[vector, anchor]: the inner products.  Dimensions that only one side has count as zero."""
    total = np.zeros((packed.shape[2], tables.shape[2]), np.int64)
    for place, plane in enumerate(packed):
        total <<= 1
        for table, picks in zip(tables, plane, strict=False):
            (np.subtract if place == 0 else np.add)(total, table[picks], out=total)
    return total


# --------------------------------------------------------------------------- candidates

def _matrix(column: pa.ListArray) -> np.ndarray:
    """The lists as rows, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates in blocks, in order of their ids."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            part = batch.slice(start, BLOCK).sort_by("id")
            packed = planes(_matrix(part.column("vector")))
            values = [part.column("id").to_numpy().tobytes(), part.column("label").to_numpy().tobytes(),
                      packed.shape[1], packed.tobytes()]
            yield pa.RecordBatch.from_pylist([dict(zip(["ids", "labels", "groups", "planes"], values, strict=True))])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, labels = (np.frombuffer(row[k], np.int64) for k in ("ids", "labels"))
            size = len(ids) * row["groups"]
            digits = len(row["planes"]) // size if size else 0
            yield ids, labels, np.frombuffer(row["planes"], np.uint8).reshape(digits, row["groups"], len(ids))


# --------------------------------------------------------------------------- the best of each search

class Best:
    """The candidates with the `most` highest scores in each of `count` searches; of equal scores the smaller ids."""

    def __init__(self, count: int, most: int) -> None:
        self.scores, self.ids = np.full((count, most), NONE), np.full((count, most), NONE)

    def add(self, searches: np.ndarray, found: np.ndarray, ids: np.ndarray) -> None:
        """`found` has a row for each of `searches`: the scores of `ids`, and NONE for those that do not count.

        `ids` are ascending and a block at most.
        """
        highest = found.max(axis=1, initial=NONE)
        better = (highest > NONE) & (highest >= self.scores[searches, -1])
        searches, found = searches[better], found[better]
        most = min(self.scores.shape[1], len(ids))
        # One number orders by score and then by place, so that ties go to the smaller id.
        top = np.argpartition(found * BLOCK - np.arange(len(ids)), -most, axis=1)[:, -most:]
        both = np.c_[self.scores[searches], np.take_along_axis(found, top, 1)]
        both_ids = np.c_[self.ids[searches], ids[top]]
        best = np.lexsort((both_ids, -both), axis=1)[:, : self.scores.shape[1]]
        self.scores[searches] = np.take_along_axis(both, best, 1)
        self.ids[searches] = np.take_along_axis(both_ids, best, 1)

    def rows(self) -> pa.RecordBatch:
        search, place = np.nonzero(self.scores > NONE)
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (search, self.ids[search, place], self.scores[search, place])], ["search", "id", "score"])


FOUND = "search long, id long, score long"


def _positives(batches: Iterable[pa.RecordBatch], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
               most: int) -> Iterator[pa.RecordBatch]:
    """For each anchor the best other candidates of its label that this task has."""
    best = Best(len(ids), most)
    groups = [part for label in np.unique(labels) for part in _parts(np.flatnonzero(labels == label))]
    groups = [(labels[part[0]], part, subset_sums(vectors[part])) for part in groups]
    for others, other_labels, packed in _blocks(batches):
        for label, part, tables in groups:
            same = np.flatnonzero(other_labels == label)
            if len(same):
                found = scores(tables, packed[:, :, same]).T
                best.add(part, np.where(others[same] == ids[part, None], NONE, found), others[same])
    yield best.rows()


def _negatives(batches: Iterable[pa.RecordBatch], labels: np.ndarray, vectors: np.ndarray, positive: np.ndarray,
               most: int, low: int) -> Iterator[pa.RecordBatch]:
    """For each anchor and positive (their scores are in `positive`, or NONE) the best candidates of
    other labels that this task has."""
    best = Best(positive.size, most)
    groups = [(part, subset_sums(vectors[part])) for part in _parts(np.arange(len(labels)))]
    for others, other_labels, packed in _blocks(batches):
        for part, tables in groups:
            found = scores(tables, packed).T
            found[other_labels == labels[part, None]] = NONE
            for place in range(positive.shape[1]):
                limit = positive[part, place, None]
                fits = (found <= limit) & (100 * found >= low * limit) & (limit > NONE)
                best.add(part * positive.shape[1] + place, np.where(fits, found, NONE), others)
    yield best.rows()


def _parts(positions: np.ndarray) -> list[np.ndarray]:
    return [positions[at : at + TOGETHER] for at in range(0, len(positions), TOGETHER)]


def _merged(found: DataFrame, most: int) -> DataFrame:
    """The best of all tasks for each search, with their rank from 1."""
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


# --------------------------------------------------------------------------- operator

def _whole_numbers(vector: Column) -> Column:
    scaled = F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")))
    return F.transform(scaled, lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW) -> DataFrame:
    """For each anchor its best `positives` of the same label, and for each of these the best `negatives`.

    A negative has another label and scores at most as high as the positive, but at least
    `low` hundredths of it; so a positive with a score below 0 has none.  A score is the
    inner product with the anchor of components times 256, rounded down.  Equal scores go by the smaller id.
    Columns: anchor_id, positive_id, rank (of the negative, from 1), negative_id,
    positive_score, negative_score.

    vectors: vec_id, label, embedding; other columns only serve `is_anchor`.  Rows with a null
    id, label or vector, or with a null or non-finite component, take no part.  Missing
    dimensions count as 0, components beyond 2,047 as that.  Rows equal in all three columns
    count once; rows that share only the id are different vectors, but none is the other's
    positive.  No rows, or no anchors, give no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        _whole_numbers(F.col("embedding")).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    # One shuffle removes repeated rows and spreads the others evenly, whatever their labels.
    rows = rows.groupBy("id", "label", "vector").agg(F.max("anchor").alias("anchor"))
    anchors = number_rows(rows.filter("anchor").drop("anchor"), ["id", "label", "vector"])
    packed = cut(rows.select("id", "label", "vector").mapInArrow(_pack, PACKED))
    count, width = anchors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    size = max(1, PASS_COMPONENTS // max(1, width or 0))
    passes = [_one_pass(packed, anchors.filter(F.col("n").between(at + 1, at + size)), positives, negatives, low)
              for at in range(0, count, size)]
    return reduce(DataFrame.unionByName, passes) if passes else vectors.sparkSession.createDataFrame([], RESULT)


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _one_pass(packed: DataFrame, anchors: DataFrame, positives: int, negatives: int, low: int) -> DataFrame:
    """`hard_negatives` of a bounded number of anchors."""
    block = anchors.select("id", "label", "vector").toArrow().combine_chunks()
    ids, labels, vectors = block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"].chunk(0))
    near = packed.mapInArrow(partial(_positives, ids=ids, labels=labels, vectors=vectors, most=positives), FOUND)
    near = _merged(near, positives).toArrow()
    search, place = near["search"].to_numpy(), near["rank"].to_numpy() - 1
    positive = np.full((len(ids), positives), NONE)
    positive[search, place] = near["score"].to_numpy()
    pairs = pa.table({"search": search * positives + place, "anchor_id": ids[search], "positive_id": near["id"],
                      "positive_score": near["score"]})
    hard = packed.mapInArrow(
        partial(_negatives, labels=labels, vectors=vectors, positive=positive, most=negatives, low=low), FOUND)
    hard = _merged(hard, negatives).select("search", "rank", F.col("id").alias("negative_id"),
                                           F.col("score").alias("negative_score"))
    return cut(hard.join(packed.sparkSession.createDataFrame(pairs), "search").select(
        *(column.split()[0] for column in RESULT.split(", "))))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector in `folder`, by id.

    Every seventh vector is given the next label, which puts some of its kind among the negatives.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
