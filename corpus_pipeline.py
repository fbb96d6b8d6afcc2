"""Turns raw documents into shuffled shards of training text.

STAGES are applied in order.  Each works on all rows that the one before it kept, so it can
be restarted from that one's Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.benchmark_search import without_benchmark
from wardflow.llm.line_quality import passing
from wardflow.llm.shards import sharded
from wardflow.llm.simhash import one_of_each
from wardflow.llm.source_mix import mixture
from wardflow.session import cut


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops poor and depleted documents, and boilerplate lines from the others."""
    return passing(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    return one_of_each(docs)


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain items of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and samples documents so that the sources come near their target weights."""
    return mixture(docs)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Gives every row its shard and slot."""
    return sharded(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("benchmark", benchmark),
    ("mix", mix),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`, each one's rows written before the next reads them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, folder))
    return docs
