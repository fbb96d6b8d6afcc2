"""Suffix sorting and repeated-text removal against brute force."""

import hashlib
import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from wardflow.llm import repeated_text
from wardflow.llm.suffix_array import suffix_array


@given(st.text("abc", max_size=60), st.integers(1, 4))
def test_suffixes_are_in_order(text, times):
    text = text * times
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute(rows, length):
    starts = Counter()
    data = [(text or "").encode() for _, text in rows]
    for d in data:
        starts.update(d[i : i + length] for i in range(len(d) - length + 1))
    out = []
    for (doc_id, _), d in zip(rows, data, strict=True):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if starts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc_id, len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def made_up_rows():
    """Texts made up for the test: passages shared whole, in part, at edges and within a text."""
    rng = random.Random(5)

    def noise(n, letters="abcdefghij é"):
        return "".join(rng.choice(letters) for _ in range(n))

    shared = [noise(n) for n in (380, 401, 430, 520, 900, 2500)]
    rows = []
    for i in range(60):
        parts = [noise(rng.randint(0, 300))]
        for _ in range(rng.randint(0, 3)):
            s = rng.choice(shared)
            a = rng.choice([0, 0, rng.randint(0, 200)])
            parts += [s[a : rng.choice([len(s), rng.randint(a, len(s))])], noise(rng.randint(0, 40))]
        rows.append((i, "".join(parts)))
    near = list(rows[3][1] + shared[5])
    for i in range(60, 75):
        copy = near.copy()
        copy[rng.randrange(len(copy))] = "#"
        rows.append((i, "".join(copy)))
    rows += [(80, None), (81, ""), (82, "x" * 1500), (83, "xy" * 600), (84, "x" * 399), (None, shared[3]), (3, rows[3][1])]
    return rows


def check(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, first int")
    got = repeated_text.remove_repeated_text(docs).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == brute(rows, 400)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got)


def test_equals_brute_force(spark):
    check(spark, made_up_rows())


def test_common_cores_are_compared_by_string(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "CORE_LIMIT", 2)
    check(spark, made_up_rows())


def test_empty_table(spark):
    assert repeated_text.remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0
