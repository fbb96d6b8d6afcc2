"""Containment search against comparing every document with every item."""

import random
import re

from wardflow.llm import benchmark_search
from wardflow.llm.benchmark_search import benchmark_matches, without_benchmark


def slow_matches(docs, items):
    def runs(text, size=5):
        words = re.sub(r"[^a-z0-9\x80-\U0010ffff]", " ", (text or "").lower()).split(" ")
        words = [w for w in words if w]
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}

    # An item of fewer than five words is compared as a whole.
    sized = [(i, next((n for n in (5, 4, 3, 2, 1) if runs(item, n)), 5), item) for i, item in items]
    found = {(k, n): runs(text, n) for k, (_, text) in enumerate(docs) for n in {n for _, n, _ in sized}}
    return sorted(
        ((d, i) for k, (d, _) in enumerate(docs) for i, n, item in sized
         if (own := runs(item, n)) and len(own & found[k, n]) >= 0.8 * len(own) - 1e-9), key=str)


def made_up(rng):
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 3)))
    items = [(i, " ".join(word() for _ in range(rng.randint(3, 90)))) for i in range(60)] + [(60, None), (None, " ".join("abcdefgh"))]
    docs = []
    for i in range(150):
        parts = [word() for _ in range(rng.choice([0, 10, 300, 5000]))]
        passage = (rng.choice(items)[1] or "").split(" ")
        for _ in range(rng.choice([0, 0, 1, 2])):
            passage[rng.randrange(len(passage))] = "zz"
        at = rng.randint(0, len(parts))
        docs.append((i, " ".join([*parts[:at], *passage, *parts[at:]]).upper() if i % 3 else ", ".join(passage)))
    return [*docs, (200, None), (None, items[5][1]), docs[3]], items


def test_equals_brute_force(spark, monkeypatch):
    docs, items = made_up(random.Random(6))
    a = spark.createDataFrame([(*r, 1.5) for r in docs], "doc_id long, text string, item_id double")
    b = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, doc_id string")
    wanted = slow_matches(docs, items)
    assert len(wanted) > 50
    for size in (10**7, 3000):
        monkeypatch.setattr(benchmark_search, "PASS_BYTES", size)
        monkeypatch.setattr(benchmark_search, "PART", size)
        assert sorted(((r.doc_id, r.item_id) for r in benchmark_matches(a, b).collect()), key=str) == wanted
        kept = without_benchmark(a, b)
        assert kept.columns == a.columns
        assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in wanted}
    assert benchmark_matches(a.limit(0), b).count() == 0
    assert benchmark_matches(a, b.limit(0)).count() == 0 and without_benchmark(a, b.limit(0)).count() == len(docs)


def test_short_items():
    searcher = benchmark_search.Searcher([(1, "Forty two"), (2, "Paris"), (3, "?!"), (4, "two forty")])
    assert sorted(searcher.find("It is forty-two, in Paris.")) == [(1, 1, 1), (2, 1, 1)]
    assert searcher.find("") == []
