"""Fingerprints, links and components against brute force."""

import random
import re

import numpy as np
import xxhash

from wardflow.llm import simhash
from wardflow.llm.components import components


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    labels = dict.fromkeys(prints)
    for start in sorted(prints):
        if labels[start] is None:
            labels[start], todo = start, [start]
            while todo:
                at = todo.pop()
                for p, other in prints.items():
                    if labels[p] is None and (prints[at] ^ other).bit_count() <= 4:
                        labels[p] = start
                        todo.append(p)
    return labels


def test_fingerprint():
    rng = random.Random(1)
    for n in [*range(12), 50, 500]:
        text = "".join(rng.choice(["Ab ", "É\x0b", "c", "d\n", "e  ", "\x1cF "]) for _ in range(n))
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def clustered(rng, n, spread):
    """Numbers in chains of small changes."""
    out = [rng.getrandbits(64) for _ in range(max(1, n // 20))]
    while len(out) < n:
        x = rng.choice(out)
        for _ in range(rng.randint(1, spread)):
            x ^= 1 << rng.randrange(64)
        out.append(x)
    return list(dict.fromkeys(out))


def test_near_within_groups(monkeypatch):
    monkeypatch.setattr(simhash, "TOGETHER", 100)
    rng = random.Random(2)
    groups = [clustered(rng, n, 7) for n in (1, 2, 3, 63, 64, 65, 300, 1, 10)]
    label = simhash.near(np.array(sum(groups, []), np.uint64), np.repeat(np.arange(len(groups)), list(map(len, groups))))
    at = 0
    for group in groups:
        assert dict(enumerate(label[at : at + len(group)] - at)) == slow_components(dict(enumerate(group)))
        at += len(group)


def test_components(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)] + [(7, 7), (999, 999)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    labels = {x: x for e in edges for x in e if e[0] != e[1]}
    for _ in labels:
        for a, b in edges:
            if a != b:
                labels[a] = labels[b] = min(labels[a], labels[b])
    assert got == labels


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 6)
    rng = random.Random(4)
    rows = []
    for _ in range(25):
        words = ["".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(250)]
        for _ in range(rng.choice([1, 2, 12])):
            copy = words.copy()
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(250)] = "X"
            rows.append((len(rows) + 5, " ".join(copy)))
    rows += [(2, None), (1000, ""), (1001, "one two"), (1002, "One  two"), (None, rows[0][1]), rows[3]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, print int")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {i: slow_fingerprint(t or "") for i, t in rows if i is not None}
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == slow_components(prints)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(slow_components(prints).values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
