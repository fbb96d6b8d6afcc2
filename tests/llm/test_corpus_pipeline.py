"""The stages of the corpus pipeline, one after the other."""

from corpus_pipeline import STAGES, run
from tests.conftest import sf_dir


def test_stages_keep_the_columns_and_most_documents(spark):
    folder = sf_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in STAGES:
        docs = stage(spark, docs, folder)
        counts.append(docs.count())
        assert docs.columns == (columns if name != "shards" else [*columns, "shard", "slot"])
    assert counts[0] > counts[1] > counts[2] > counts[3] > counts[0] // 3 and counts[4] == counts[5] > 0
    assert run(spark, folder).count() == counts[5]


def test_stages_take_no_rows(spark):
    folder = sf_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
