"""The permutation and the shards it fills."""

from collections import defaultdict

import numpy as np
import pytest

from wardflow.llm.shards import permuted, sharded


@pytest.mark.parametrize("count", [1, 2, 3, 10, 99, 100, 101, 12345])
def test_every_number_has_its_own_place(count):
    places = permuted(np.arange(count), count)
    assert sorted(places.tolist()) == list(range(count))
    assert count < 99 or abs(np.corrcoef(places, np.arange(count))[0, 1]) < 0.3
    assert count < 99 or (places != permuted(np.arange(count), count, seed=2)).any()


def test_shards_are_even_and_without_gaps(spark):
    rows = [(i, f"text {i}", "b") for i in range(500)] + [(None, None, "a"), (3, "", "a"), (3, "text 3", "b"), (3, "text 3", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    got = sharded(docs, 7).collect()
    assert sorted(map(str, (r[:2] for r in got))) == sorted(map(str, (r[:2] for r in rows)))
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharded(docs.repartition(3), 7).collect()
    assert {r.doc_id: r.slot for r in got if r.doc_id != 3} == {r.doc_id: r.slot for r in again if r.doc_id != 3}
    assert sharded(docs.limit(0)).count() == 0


def test_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a", 7, "x", 3, 4)], "doc_id long, text string, _at long, _number string, shard int, _row int")
    (got,) = sharded(docs, 2).collect()
    assert got.asDict() == {"doc_id": 1, "text": "a", "_at": 7, "_number": "x", "shard": 0, "_row": 4, "slot": 0}
