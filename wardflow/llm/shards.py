"""A reproducible shuffle of a corpus into shards, by a permutation of row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wardflow.functions.sequence import number_rows
from wardflow.llm.rolling import U64, mixed
from wardflow.llm.rows import ROW, packed

SHARDS, SEED, FEISTEL_ROUNDS = 40, 1, 6


def permuted(numbers: np.ndarray, count: int, seed: int = SEED) -> np.ndarray:
    """Where a pseudorandom permutation of 0 .. count - 1 puts `numbers`.

    A Feistel network permutes a square of at least `count` fields, given as row and
    column.  A number that lands beyond `count` walks on along its cycle until it lands
    below; as every number started below, it does.
    """
    side = max(1, int(np.ceil(np.sqrt(count))))
    side += side * side < count
    at = numbers.astype(np.int64)
    walking = np.ones(len(at), bool)
    while walking.any():
        left, right = np.divmod(at[walking], side)
        for step in range(FEISTEL_ROUNDS):
            noise = mixed(right.astype(U64) + mixed(np.array([seed * FEISTEL_ROUNDS + step + 1], U64)))
            left, right = right, (left + (noise % U64(side)).astype(np.int64)) % side
        at[walking] = left * side + right
        walking = at >= count
    return at


def sharded(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """`docs` (with doc_id and text) plus shard and slot.

    Rows are numbered in the order of id and text and permuted; number p goes to shard
    p mod `shards`, slot p div `shards`.  So shards differ by one row at most, slots
    have no gaps, and where a row goes can be computed from its number alone.  The same
    rows and seed give the same places, up to rows equal in id and text, which may swap.
    Null ids come first; an empty table stays empty; columns that are named shard or
    slot are replaced.
    """
    numbered = number_rows(packed(docs).select(*ROW, "_row"), ROW, name="_number")
    count = numbered.count()

    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy() - 1, count, seed))

    placed = numbered.select("_row", F.pandas_udf(place, LongType())("_number").alias("_at"))
    row = F.col("_row").withField("shard", (F.col("_at") % shards).cast("int")).withField("slot", F.floor(F.col("_at") / shards))
    return placed.select(row.alias("_row")).select("_row.*")


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", F.xxhash64(text).cast("string").alias("text"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharded(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
