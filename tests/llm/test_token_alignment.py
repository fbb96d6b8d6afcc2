"""Alignments against plain scans over whole texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tests.conftest import sf_dir
from wardflow.llm.token_alignment import _byte_of, aligned, alignment_digests, shared_cuts

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made up for the test.
ODD = [None, "", " ", "  ", "a", " a  b ", "tab\tand\nline \n end", "▁under", "日本語 のテキスト", "naïve café́", "\x00\x1c x",
       "<s> </s> <|endoftext|> <0x41>", "👩‍👩‍👧 family", "a" * 700, " " * 300, "don't  we'll stop", "x　y   z", "ab ab ab"]


def plain_alignment(texts):
    """(a ids, b ids, groups) of each text, encoded whole and cut at the intersection of all ends."""
    a_model = tokenizers.Tokenizer.from_file(A_FILE)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    byte_of = _byte_of()
    for text in texts:
        if not text:
            yield [], [], []
            continue
        a, b = a_model.encode(f" {text}", add_special_tokens=False).ids, b_model.encode(text)
        a_bytes = [bytes(byte_of[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
                   else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            yield [], [], []
            continue
        a_ends, b_ends = (np.cumsum([*map(len, x)]).tolist() for x in (a_bytes, b_bytes))
        groups, i, j = [], 0, 0
        for end in sorted({*a_ends} & {*b_ends}):
            ii, jj = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append((a[i:ii], b[j:jj]))
            i, j = ii, jj
        yield a, b, groups


def check(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = dict(zip([r[0] for r in rows], plain_alignment([r[1] for r in rows]), strict=True))
    for row in aligned(table, A_FILE, B_FILE).collect():
        a, b, groups = expected[row.doc_id]
        assert (row.a_ids, row.b_ids) == (a, b)
        a_cuts, b_cuts = [0, *row.a_cuts], [0, *row.b_cuts]
        assert groups == [(a[i:j], b[k:m]) for i, j, k, m in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])]
    counts = Counter((a[-1], b[-1]) for _, _, groups in expected.values() for a, b in groups)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for row in alignment_digests(table, A_FILE, B_FILE).collect():
        a, b, groups = expected[row.doc_id]
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert row[1:] == (
            len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_odd_texts(spark):
    check(spark, [*enumerate(ODD), (99, "\n".join(x or "" for x in ODD if x != "▁under"))])


def test_documents(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet")
    check(spark, [tuple(r) for r in docs.select("doc_id", "text").collect()])


@pytest.mark.parametrize("seed", range(20))
def test_cuts_are_all_shared_ends(seed):
    random = np.random.default_rng(seed)
    size = int(random.integers(1, 400))
    a, b = (np.union1d(random.choice(size, int(random.integers(0, size))), size) for _ in range(2))
    shared = np.intersect1d(a, b)
    last = np.union1d(np.searchsorted(a, random.choice(shared, len(shared) // 9)), len(a) - 1)
    in_a, in_b = shared_cuts(a, b, last)
    assert a[in_a].tolist() == b[in_b].tolist() == shared.tolist()


def test_no_rows_repeated_rows_and_clashing_columns(spark):
    schema = "doc_id long, text string, row string, links int, a int, count int"
    assert alignment_digests(spark.createDataFrame([], schema), A_FILE, B_FILE).count() == 0
    rows = [(None, "one two", "", 1, 2, 3)] * 2 + [(5, "one two", None, 1, 2, 3)]
    found = alignment_digests(spark.createDataFrame(rows, schema), A_FILE, B_FILE).collect()
    assert len(found) == 3 and len({tuple(r)[1:] for r in found}) == 1 and found[0].count_sum == 3 * found[0].n_links
