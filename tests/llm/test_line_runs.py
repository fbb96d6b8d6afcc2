"""Repeated line runs against brute force."""

import random

import pytest

from wardflow.llm.line_runs import remove_repeated_runs


def brute(docs, min_lines, min_words):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        lines = (text or "").split("\n")
        places = [i for i, x in enumerate(lines) if x.split()]
        gone = set()
        for k in range(len(places)):
            # Longer runs are made up of runs of these sizes, as every line has a word.
            for size in range(min_lines, min(max(min_lines, min_words), len(places) - k) + 1):
                run = tuple(lines[i] for i in places[k : k + size])
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in seen:
                        gone.update(range(k, k + size))
                    seen.add(run)
        drop = {places[k] for k in gone}
        for k in gone:
            if k + 1 in gone:
                drop.update(range(places[k], places[k + 1]))
        out[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in drop) if text is not None else None
    return out


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 1), (2, 5), (3, 1), (5, 1), (1, 6)])
def test_equals_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["", " ", "a", "b b", "c c c", "d d", "é", "f"]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 14)))) for i in range(60)]
    docs += [(100 + i, docs[i][1]) for i in range(10)] + [(200, None), (201, "\n".join(["a"] * 3000))]
    table = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, rank int")
    got = remove_repeated_runs(table, min_lines, min_words).collect()
    assert {r.doc_id: r.text for r in got} == brute(docs, min_lines, min_words)
    assert all(r.n_lines - r.n_removed == len(r.text.split("\n")) for r in got if r.text)


def test_words_are_counted_per_match(spark):
    """Two short passages from different documents are no long one."""
    a, b = "a1 a2 a3\na4 a5 a6", "b1 b2 b3\nb4 b5 b6"
    docs = [(1, f"{a}\nx"), (2, f"{b}\ny"), (3, f"{a}\n{b}"), (4, f"z\n{a}\n{b}")]
    got = remove_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string"), 2, 10).collect()
    assert {r.doc_id: r.text for r in got} == dict(docs) | {4: "z"}


def test_long_passage_on_one_line(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = [(1, f"a\n{passage}\nshort line"), (2, f"b\n{passage}\nc\nshort line"), (3, passage)]
    got = remove_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: docs[0][1], 2: "b\nc\nshort line", 3: ""}


def test_odd_rows(spark):
    text = "one two three\nfour five six"
    table = spark.createDataFrame([(None, text), (3, text), (5, "x\ny"), (5, "x\ny")], "doc_id long, text string")
    got = sorted(map(str, remove_repeated_runs(table, 2, 1).select("doc_id", "text").collect()))
    assert got == sorted(map(str, spark.createDataFrame([(None, text), (3, ""), (5, "x\ny"), (5, "x\ny")], table.schema).collect()))
    assert remove_repeated_runs(table.limit(0)).count() == 0
