"""Hard negatives against a plain search through all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from wardflow.llm import hard_negatives as module
from wardflow.llm.hard_negatives import hard_negatives, mined_negatives, planes, scores, subset_sums

SCHEMA = "vec_id long, label int, embedding array<float>"


def plain_search(rows, is_anchor, positives=5, negatives=5, low=80):
    kept = {(i, label, tuple(vector)) for i, label, vector in rows if None not in (i, label, vector)
            and all(x is not None and math.isfinite(x) for x in vector)}
    kept = [(i, label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, label, vector in kept]
    out = []
    for anchor, label, vector in kept:
        if not is_anchor(anchor):
            continue
        scored = [(-sum(x * y for x, y in zip(vector, v, strict=False)), i, other) for i, other, v in kept]
        near = sorted(x[:2] for x in scored if x[2] == label and x[1] != anchor)[:positives]
        for minus, positive in near:
            hard = sorted(x[:2] for x in scored if x[2] != label and low * -minus <= 100 * -x[0] <= 100 * -minus)
            out += [(anchor, positive, rank, i, -minus, -score) for rank, (score, i) in enumerate(hard[:negatives], 1)]
    return sorted(out)


def check(spark, rows, every):
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % every == 0)
    expected = plain_search(rows, lambda i: i % every == 0)
    assert sorted(map(tuple, found.collect())) == expected
    return expected


def test_bit_planes_give_inner_products():
    random = np.random.default_rng(1)
    vectors, anchors = random.integers(-900, 900, (50, 21)), random.integers(-900, 900, (9, 21))
    assert (scores(subset_sums(anchors), planes(vectors)) == vectors @ anchors.T).all()


@pytest.mark.parametrize("components", [module.PASS_COMPONENTS, 40])
def test_many_ties_and_several_passes(spark, monkeypatch, components):
    monkeypatch.setattr(module, "PASS_COMPONENTS", components)
    random = np.random.default_rng(2)
    rows = [(i, int(random.integers(3)), (random.integers(-3, 4, 10) / 4).tolist()) for i in range(300)]
    rows += [(i, 1 + i % 2, [0.5] * 10) for i in range(300, 420)]
    assert len(check(spark, rows, 20)) > 100


def test_odd_rows(spark):
    good = [(i, i % 2, [0.1 * i, 0.3, 0.2]) for i in range(12)]
    odd = [(None, 1, [1.0]), (50, None, [1.0]), (51, 1, None), (52, 1, [float("nan")]), (53, 1, [1.0, None]),
           (54, 0, [float("inf")]), (55, 0, []), (56, 1, [1.0, 1.0, 1.0, 1.0]), (60, 7, [1.0]), (-4, 0, [-1.0, -1.0])]
    assert check(spark, good + odd + good[:3], 4)


def test_no_rows_and_clashing_columns(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    rows = [(i, i % 2, [1.0, i / 9], 0, 0, 0) for i in range(9)]
    table = spark.createDataFrame(rows, SCHEMA + ", id int, vector int, anchor int")
    assert hard_negatives(table, F.col("vec_id") == 99).count() == 0
    assert hard_negatives(table, F.col("vec_id") == 4).count() > 0


def test_vectors_of_a_table(spark):
    rows = spark.read.parquet(f"{sf_dir('sf0.01')}/embeddings.parquet").select("vec_id", "label", "embedding").collect()
    rows = [(i, (label + 1) % 10 if i % 7 == 0 else label, vector) for i, label, vector in rows]
    found = mined_negatives(spark, sf_dir("sf0.01"))
    assert sorted(map(tuple, found.collect())) == plain_search(rows, lambda i: i % 100 == 0)
