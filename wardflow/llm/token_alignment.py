"""Aligns the tokens that two tokenizers make of the same texts.

Both token sequences spell the same bytes.  Where a token of one ends at the same byte as a
token of the other, the text can be cut for both; the tokens between neighbouring cuts form
a group, the smallest pieces in which the two can be compared.  So scores or labels that
one model gives its tokens can be carried over to those of another model.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardflow.llm.word_tokens import Words, portions, sums, token_ids
from wardflow.session import cut

#: A space between two other characters, none of them white: tokens of both kinds begin there.
WORD_START = re.compile(r" (?=\S)(?<=\S )")

ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>"
DIGESTS = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<struct<a:int,b:int>>"


# --------------------------------------------------------------------------- the two tokenizers

def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in order for the
    characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Pair:
    """A byte-level tokenizer file (a) and a sentencepiece model (b), with the bytes of their tokens."""

    def __init__(self, a_file: str, b_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self._a = Tokenizer.from_file(a_file)
        self._a.encode_special_tokens = True
        #: Whether a space and the letters after it are read as one word.
        self._letters_whole = [x for x, _ in self._a.pre_tokenizer.pre_tokenize_str(" aB b")] == ["ĠaB", "Ġb"]
        self._b = SentencePieceProcessor(model_file=b_file)
        byte_of = _byte_of()
        entries = self._a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.a_bytes[i] = bytes(map(byte_of.get, entry)) if byte_of.keys() >= {*entry} else entry.encode()
        pieces = map(self._b.id_to_piece, range(self._b.get_piece_size()))
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([*map(len, x)]) for x in (self.a_bytes, self.b_bytes))
        self.words = Words(self._encode)

    def _encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], list[list[int]]]:
        """Tokens of each kind for a space and the word, and whether both spell just that."""
        letters = {f" {word}": f"Ġ{word}" for word in words if self._letters_whole and word.isascii() and word.isalpha()}
        a = token_ids(self._a, [f" {word}" for word in words], letters)
        b = self._b.encode(words, num_threads=1) if words else []
        return a, b, [[self._spelled(*x)] for x in zip(words, a, b, strict=True)]

    def _spelled(self, text: str, a: Iterable[int], b: Iterable[int]) -> bool:
        whole = f" {text}".encode()
        return whole == b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of a and of b for all texts end to end, and how many each text has.

        Texts that are null or empty, or that either kind cannot spell, have none.
        """
        words = [WORD_START.split(text) if text else [] for text in texts]
        counts = np.array([*map(len, words)], np.int64)
        (a, a_sizes), (b, b_sizes), (exact, _) = self.words.take([word for one in words for word in one])
        good = sums(exact, counts) == counts
        kept = np.repeat(good, counts)
        a, b = a[np.repeat(kept, a_sizes)], b[np.repeat(kept, b_sizes)]
        return a, b, sums(a_sizes, counts) * good, sums(b_sizes, counts) * good


@cache
def _pair(a_file: str, b_file: str) -> Pair:
    return Pair(a_file, b_file)


# --------------------------------------------------------------------------- shared cuts

def shared_cuts(a: np.ndarray, b: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in `a` and in `b` of the ends that both have; each is ascending.

    `last` holds the positions in `a` of ends that are known to be shared, the very last
    among them.  The stretch before each is divided at a shared end near its middle, and so
    are both halves, until no stretch has one inside.  All stretches are divided side by side.
    """
    partner = np.full(len(a), -1)
    partner[last] = np.searchsorted(b, a[last])
    low, high = np.r_[0, last[:-1] + 1] if len(last) else last, last  # the ends inside a stretch: low to high - 1
    while len(low):
        inside = low < high
        low, high = low[inside], high[inside]
        found, at = _near_middle(a, b, low, high)
        divided = found >= 0
        low, high, found = low[divided], high[divided], found[divided]
        partner[found] = at[divided]
        low, high = np.stack([low, found + 1], 1).ravel(), np.stack([found, high], 1).ravel()
    cuts = np.flatnonzero(partner >= 0)
    return cuts, partner[cuts]


def _near_middle(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch of `a` a shared end as near to its middle as any, as positions in `a` and `b`; -1 if none."""
    found, partner = np.full(len(low), -1), np.full(len(low), -1)
    middle, open_, step = (low + high) // 2, np.arange(len(low)), 0
    while len(open_):
        for side in (step, -step - 1):
            at = middle[open_] + side
            inside = (low[open_] <= at) & (at < high[open_])
            end = a[np.where(inside, at, 0)]
            match = np.searchsorted(b, end)
            hit = inside & (b[match] == end)
            found[open_[hit]], partner[open_[hit]] = at[hit], match[hit]
            open_ = open_[~hit]
        step += 1
        open_ = open_[(middle[open_] + step < high[open_]) | (middle[open_] - step > low[open_])]
    return found, partner


# --------------------------------------------------------------------------- alignments

def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values.astype(np.int32))


def _align(batches: Iterable[pa.RecordBatch], a_file: str, b_file: str) -> Iterator[pa.RecordBatch]:
    pair = _pair(a_file, b_file)
    for batch in portions(batches):
        a, b, n_a, n_b = pair.encode(batch.column("text").to_pylist())
        a_ends, b_ends = np.cumsum(n_a), np.cumsum(n_b)
        a_cuts, b_cuts = shared_cuts(np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b]), a_ends[n_a > 0] - 1)
        groups = np.diff(np.searchsorted(a_cuts, np.r_[0, a_ends]))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), _lists(a, n_a), _lists(b, n_b),
            _lists(a_cuts + 1 - np.repeat(a_ends - n_a, groups), groups),
            _lists(b_cuts + 1 - np.repeat(b_ends - n_b, groups), groups),
        ], ["doc_id", "a_ids", "b_ids", "a_cuts", "b_cuts"])


def aligned(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """The tokens of every whole text by both tokenizers, and where they can be cut together.

    Group g holds a_ids[a_cuts[g - 1]:a_cuts[g]] and b_ids[b_cuts[g - 1]:b_cuts[g]], counting
    from 0, the first group from the texts' beginning.  `a_file` is a byte-level tokenizer,
    which reads a space and the text, `b_file` a sentencepiece model that puts this space
    itself; every executor reads both files.  The names of special tokens are plain text.

    docs: doc_id, text; other columns are left out.  One row for each row of `docs`, repeated
    ones and null ids included.  Texts that are null or empty, or that one of the two cannot
    spell byte by byte, have no tokens and no cuts.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(partial(_align, a_file=a_file, b_file=b_file), ALIGNED)


# --------------------------------------------------------------------------- report

@cache
def _cells(first: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal ids below `size` after a comma, and after the character `first`."""
    width = f"S{len(str(size)) + 1}"
    return tuple(np.array([f"{before}{i}" for i in range(size)], width) for before in (",", first))


def _numbers(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, a hash of the groups' ids, and the two ids that end each group."""
    for batch in batches:
        (a, n_a), (b, n_b), (a_cuts, groups), (b_cuts, _) = map(_numbers, batch.columns[1:])
        a_ends = a_cuts + np.repeat(np.cumsum(n_a) - n_a, groups)
        b_ends = b_cuts + np.repeat(np.cumsum(n_b) - n_b, groups)
        a_starts, b_starts = np.r_[0, a_ends[:-1]], np.r_[0, b_ends[:-1]]
        # A group's ids are written after those of the groups before it, a's before b's.
        a_places = np.arange(len(a)) + np.repeat(b_starts, a_ends - a_starts)
        b_places = np.arange(len(b)) + np.repeat(a_ends, b_ends - b_starts)
        size = int(max(a.max(initial=0), b.max(initial=0))) + 1
        size = 1 << size.bit_length()  # so that few tables are made
        (plain, a_first), (_, b_first) = _cells(";", size), _cells("|", size)
        cells = np.empty(len(a) + len(b), plain.dtype)
        cells[a_places], cells[b_places] = plain[a], plain[b]
        cells[a_places[a_starts]], cells[b_places[b_starts]] = a_first[a[a_starts]], b_first[b[b_starts]]
        ends = np.cumsum(n_a + n_b).tolist()
        written = (cells[start:end].tobytes().replace(b"\0", b"")[1:] for start, end in zip([0, *ends], ends))
        links = pa.StructArray.from_arrays([pa.array(a[a_ends - 1]), pa.array(b[b_ends - 1])], ["a", "b"])
        yield pa.RecordBatch.from_arrays([
            batch.column(0), *(pa.array(x, pa.int64()) for x in (n_a, n_b, groups)),
            pa.array([hashlib.sha256(x).hexdigest() if x else "" for x in written], pa.string()),
            pa.ListArray.from_arrays(batch.column(3).offsets, links),
        ], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])


def _align_and_digest(batches: Iterable[pa.RecordBatch], a_file: str, b_file: str) -> Iterator[pa.RecordBatch]:
    return _digest(_align(batches, a_file, b_file))


def alignment_digests(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Figures on each text's alignment, and how common its links are in the whole corpus.

    A link is a pair of tokens that end together; its count is how many links of the corpus
    join the same two ids.  Per row of `docs`: doc_id, n_a, n_b, n_groups, n_links, n_best
    (links whose count is the highest that their b id has), count_sum (over the links) and
    groups_sha256, of the groups written as `a1,a2|b1;a3|b2,b3`.  Rows without tokens have
    zeros and an empty string.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digests = rows.mapInArrow(partial(_align_and_digest, a_file=a_file, b_file=b_file), DIGESTS)
    digests = cut(digests.withColumn("row", F.monotonically_increasing_id()))
    links = digests.select("row", F.explode("links").alias("link")).select("row", "link.a", "link.b")
    counts = cut(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("count")))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    # Two tokens that end together spell a text and an end of it, so there are no more such
    # pairs than the vocabularies' tokens have ends: some hundred thousand, whatever the corpus.
    counts = F.broadcast(counts.join(highest, "b"))
    totals = links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.count(F.lit(1)).alias("n_links"), F.sum((F.col("count") == F.col("highest")).cast("long")).alias("n_best"),
        F.sum("count").alias("count_sum"))
    return digests.join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(x, F.lit(0)).alias(x) for x in ("n_links", "n_best", "count_sum")),
        "groups_sha256")


def token_alignment_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """`alignment_digests` of the documents in `folder`.

    `tokenizers` is the folder of byte_bpe_50k.json and piece_bpe_32k.model, by default TOKENIZER_DIR.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return alignment_digests(docs, f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
