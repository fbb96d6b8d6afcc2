"""Targets, sample sizes and the words a mix takes."""

import random
from collections import defaultdict

import pytest

from wardflow.llm.source_mix import inclusion, mixed, mixture, targets


def slow_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    stopped = {}
    while True:
        left = sum(sizes.values()) - sum(stopped.values())
        free = sum(w for s, w in weights.items() if s not in stopped)
        over = [s for s in sizes if s not in stopped and left * weights[s] / free > 3 * sizes[s]]
        if not over:
            return {s: stopped.get(s, left * weights[s] / free) for s in sizes}
        stopped |= {s: 3 * sizes[s] for s in over}


@pytest.mark.parametrize("seed", range(3))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 5, 100, 3000, 10**6]) for s in ["b", "ä", "a", "Z", "", "😀", None]} | {"x": 7}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in targets(table).collect()}
    assert got == pytest.approx(slow_targets(sizes))


def rows(rng):
    sources = ["a", "a", "a", "b", "c", "d", None]
    out = [(i, "w " * int(rng.lognormvariate(4, 1.2)), rng.choice(sources)) for i in range(3000)]
    return [*out, (9000, None, "b"), (9001, "", "e"), (None, "one two", "c"), out[5]]


def test_sources_come_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr("wardflow.llm.source_mix.RANKED", 20)
    data = rows(random.Random(3))
    docs = spark.createDataFrame([(*r, "x") for r in data], "doc_id long, text string, source string, size string")
    got = mixed(docs).collect()
    assert len(got) == len(data) and set(got) == set(mixed(docs).collect())
    source_of = {r[0]: r[2] for r in data}
    taken, size = defaultdict(int), defaultdict(int)
    for r in got:
        assert 0 <= r.copies <= 3
        taken[source_of[r.doc_id]] += r.size * r.copies
        size[source_of[r.doc_id]] += r.size
    wanted = slow_targets(size)
    for source, target in wanted.items():
        assert taken[source] == pytest.approx(target, rel=0.02), source
    rest = [r.copies for r in got if source_of[r.doc_id] == "a"]
    assert len(set(rest)) == 2
    out = mixture(docs)
    assert out.columns == docs.columns
    assert out.where("doc_id < 9000").count() == sum(r.copies for r in got if r.doc_id is not None and r.doc_id < 9000)


def slow_chances(sizes, quota):
    """The chance of each size: proportional to it, but 1 at most."""
    certain = set()
    while True:
        rest = [s for i, s in enumerate(sizes) if i not in certain]
        part = (quota - len(certain)) / sum(rest) if rest else 0
        over = {i for i, s in enumerate(sizes) if i not in certain and part * s >= 1}
        if not over:
            return {s: 1.0 if i in certain else part * s for i, s in enumerate(sizes)}
        certain |= over


def test_chances_grow_with_the_size(spark):
    rng = random.Random(5)
    groups = {i: [rng.randint(100, 108) for _ in range(rng.randint(1, 40))] for i in range(60)} | {99: [1, 2, 3, 50, 50]}
    quotas = {i: rng.randint(1, len(sizes)) for i, sizes in groups.items()}
    rows = [("=a", i, s, sizes.count(s), quotas[i]) for i, sizes in groups.items() for s in set(sizes)]
    got = inclusion(spark.createDataFrame(rows, "of string, class int, size long, n long, quota long")).collect()
    for r in got:
        chance = 1.0 if r.certain else r.odds / (1 + r.odds) if r.odds else 0.0
        assert chance == pytest.approx(slow_chances(groups[r["class"]], r.quota)[r.size])


def test_share_of_documents_taken_matches_their_chances(spark):
    docs = spark.range(40000).selectExpr(
        "id as doc_id", "repeat('w ', if(id < 20000, 101, 107)) as text", "if(id % 10 < 3, 'a', 'b') as source")
    taken = defaultdict(list)
    for r in mixed(docs, weights=(27, 73)).where("target < source_size").collect():
        taken[r.size].append(r.copies)
    assert {size: len(copies) for size, copies in taken.items()} == {101: 6000, 107: 6000}
    chances = slow_chances([101] * 6000 + [107] * 6000, sum(map(sum, taken.values())))
    for size, copies in taken.items():
        assert sum(copies) / len(copies) == pytest.approx(chances[size], abs=0.012)


def test_empty_table(spark):
    assert mixed(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
