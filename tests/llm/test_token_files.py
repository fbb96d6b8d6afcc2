"""Token files against whole texts encoded one by one."""

import os
import zlib

import numpy as np
import pytest
import tokenizers

from tests.conftest import sf_dir
from wardflow.llm.token_files import END, Encoder, Sequences, write_token_files, written_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test.
ODD = [None, "", " ", "\n", "Don't STOP", "café ́x", "a b c\u001cd", "ΟΔΟΣ Σ", "x<|endoftext|>y <|ENDOFTEXT|>",
       "日本 語", "12345 ...!?", "ab " * 3000, "z" * 5000, "# # #",
       "It's. It's, a_b. é. é., X.", "<|ENDOFTEXT|>. <|endoftext|>.",
       "x<|endoftext|> École<|endoftext|>!! ", "É!' s a!'s b'! 'S  ÀB'S?! x\u0331!\u0338 H\u0331 h\u0331. İ. Iß** Ǆ,, ª() 5!! ſ≠, a=\u0338 “Où…” ",
       "".join(f" {chr(x)}.{chr(x)}!{chr(x)}{chr(x)}'' " for x in range(1, 0x250))]


TOKENIZER = tokenizers.Tokenizer.from_file(FILE)


def encoded(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, END]


def check(spark, path, rows, length):
    """`rows` in the order in which they must stand."""
    expected, start = [], 0
    for doc_id, text in rows:
        ids = np.array(encoded(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = [tuple(row) for row in written_documents(spark, path).orderBy("start").collect()]
    assert found == expected
    sequences = Sequences(path)
    whole = [x for i in range(len(sequences)) for x in sequences[i][0][np.array(sequences[i][1])].tolist()]
    assert whole == [x for _, text in rows for x in encoded(text)]
    assert all(len(part) == length for i in range(len(sequences)) for part in sequences[i])


@pytest.mark.parametrize("length, file_tokens", [(7, 100), (1024, 1 << 22)])
def test_odd_texts_round_trip(spark, scratch_dir, length, file_tokens):
    rows = [(i * 3 - 9, text) for i, text in enumerate(ODD)]
    table = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    write_token_files(table, f"{scratch_dir}/tokens", FILE, length, file_tokens)
    check(spark, f"{scratch_dir}/tokens", rows, length)


def test_words_are_encoded_once_whatever_their_case_and_punctuation():
    encoded_once = []

    class Watched(Encoder):
        def _encode(self, words):
            encoded_once.extend(words)
            return super()._encode(words)

    Watched(FILE).encode(["École!!! ÉCOLE*** école, (école) ÉCOLE", "naïve École!!! "])
    assert sorted(encoded_once) == sorted(["école", "!!!", "***", ",", "(école", ")", "naïve", ""])


def test_documents_round_trip(spark, scratch_dir):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet")
    write_token_files(docs, f"{scratch_dir}/tokens", FILE, 128, 20_000)
    check(spark, f"{scratch_dir}/tokens", [tuple(r) for r in docs.orderBy("doc_id").select("doc_id", "text").collect()], 128)


def test_sequences_are_not_copied(spark, scratch_dir):
    write_token_files(spark.createDataFrame([(1, "one two three")], "doc_id long, text string"), f"{scratch_dir}/t", FILE, 2)
    ids, mask = Sequences(f"{scratch_dir}/t")[1]
    assert not ids.flags.owndata and not ids.flags.writeable and mask.to_pylist() == [True, True]
    with pytest.raises(IndexError):
        Sequences(f"{scratch_dir}/t")[2]


def test_no_rows_repeated_rows_and_clashing_columns(spark, scratch_dir):
    schema = "doc_id int, text string, text_hash int, file string"
    write_token_files(spark.createDataFrame([], schema), f"{scratch_dir}/none", FILE)
    assert written_documents(spark, f"{scratch_dir}/none").count() == 0 and len(Sequences(f"{scratch_dir}/none")) == 0
    rows = [(4, "one", 1, ""), (None, "two", 2, ""), (4, "one", 1, ""), (None, None, 3, "")]
    write_token_files(spark.createDataFrame(rows, schema), f"{scratch_dir}/some", FILE)
    found = written_documents(spark, f"{scratch_dir}/some").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 4, 4] and found[-1].start + found[-1].n_tokens == 7
