"""Toxicity scores learned from confirmed toxic and unlabelled texts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import cut

#: Bounds of what is learned from: toxic texts, unlabelled texts, words.
TOXIC, UNLABELLED, WORDS = 4000, 8000, 1000
#: A word must be in so many of these texts.
MIN_TEXTS = 5
#: Letters of a word's beginning.
STEM = 4
STEPS, RATE, DECAY = 400, 0.05, 1e-4
#: One text in so many is kept for testing.
HELD_OUT = 5

_WORD = re.compile(r"[^\W_]+")


def text_words(text: str | None) -> set[str]:
    """The different words of a text, and how the longer ones begin, whatever their ending."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "-" for w in words if len(w) > STEM}


def fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier from rows of 0 and 1.

    Minimises the risk that toxic and clean texts would have: the loss of calling the
    toxic ones clean, times the prior, plus the loss of calling unlabelled ones toxic
    less the part of it that the toxic ones among them cause.  That difference can't be
    below zero; where the sample makes it so, the step undoes it instead.
    """
    def probability(x):
        return 1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30)))

    def gradient(x, error):
        return np.append(x.T @ error, error.sum()) / len(x)

    weights, bias = np.zeros(toxic.shape[1], np.float32), np.float32(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, STEPS + 1):
        p, u = probability(toxic), probability(unlabelled)
        clean_risk = -np.log1p(-u + 1e-7).mean() + prior * np.log1p(-p + 1e-7).mean()
        clean = gradient(unlabelled, u) - prior * gradient(toxic, p)
        slope = prior * gradient(toxic, p - 1) + clean if clean_risk >= 0 else -clean
        slope[:-1] += DECAY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = (weights - change[:-1]).astype(np.float32), np.float32(bias - change[-1])
    return weights, float(bias)


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept for testing; those without an id are."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(0)) % HELD_OUT == 0


def _sample(batches):
    for batch in batches:
        found = [sorted(text_words(t)) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], ["toxic", "words"])


def telling_words(texts: DataFrame, toxic: int, others: int) -> list[str]:
    """The words whose share of texts differs most between toxic and unlabelled ones."""
    counts = texts.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("u")).withColumn("n", F.col("t") + F.col("u"))
    share = F.col("n") / (toxic + others)
    difference = F.abs(F.col("t") / toxic - F.col("u") / others) / F.sqrt(share * (1 - share) + 1e-9)
    return [r.word for r in counts.where(F.col("n") >= MIN_TEXTS).orderBy(difference.desc(), "word").limit(WORDS).collect()]


def learn(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """The weight of each word and the bias, from bounded samples of rows that aren't held out."""
    known = labels.where(~held_out("doc_id") & F.col("toxic").isNotNull())
    order = F.xxhash64("doc_id")
    confirmed = known.where("toxic = 1").select("doc_id", F.lit(True).alias("toxic")).orderBy(order).limit(TOXIC)
    others = docs.where(~held_out("doc_id")).select("doc_id", F.lit(False).alias("toxic")).orderBy(order).limit(UNLABELLED)
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    # The ids broadcast are TOXIC + UNLABELLED at most.
    texts = cut(docs.select("doc_id", "text").join(F.broadcast(confirmed.union(others)), "doc_id").select("toxic", "text").mapInArrow(
        _sample, "toxic boolean, words array<string>"))
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2 or not 0 < prior < 1:
        return {}, 30.0 if prior == 1 else -30.0
    place = {w: i for i, w in enumerate(telling_words(texts, sizes[True], sizes[False]))}

    def rows(batches):
        for batch in batches:
            out = []
            for found in batch.column("words").to_pylist():
                row = np.zeros(len(place), bool)
                row[[place[w] for w in found if w in place]] = True
                out.append(np.packbits(row).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(out, pa.binary())], ["toxic", "row"])

    table = {True: [], False: []}
    for toxic, row in texts.mapInArrow(rows, "toxic boolean, row binary").collect():
        table[toxic].append(row)
    toxic, unlabelled = (
        np.unpackbits(np.frombuffer(b"".join(sorted(table[k])), np.uint8).reshape(len(table[k]), -1), axis=1, count=len(place)).astype(np.float32)
        for k in (True, False))
    weights, bias = fit(toxic, unlabelled, prior)
    return dict(zip(place, weights.tolist(), strict=True)), bias


def scored(docs: DataFrame, weights: dict[str, float], bias: float) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).

    A score depends on the text's different words alone.  Null and empty texts get the
    score of a text without telling words; repeated rows get equal scores; an empty
    table gives no rows.
    """

    def run(batches):
        known = weights.keys()
        for batch in batches:
            sums = np.array([bias + sum(weights[w] for w in sorted(text_words(t) & known)) for t in batch.column("text").to_pylist()])
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text", held_out("doc_id").alias("held_out")).mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scored(docs, *learn(docs, spark.read.parquet(f"{folder}/labels.parquet")))
