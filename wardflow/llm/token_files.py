"""Writes the token ids of texts as Arrow files of equal-length sequences, and reads them.

The documents' tokens are laid end to end in order of doc_id and cut into sequences of
one length.  Each file is in the Arrow file format and holds the columns

* `ids`: the sequence, a fixed-size list of unsigned integers of 16 bits, or of 32 if the
  tokenizer has more than 65,536 tokens,
* `mask`: a fixed-size list of booleans, true for every token and false for the padding that
  fills up the last sequence of a file,
* `doc_ids` and `doc_starts`: the documents that begin in the sequence, and where.

A document lies in one file.  A training job maps the files into memory and takes any
sequence and its mask without copying or decoding (`Sequences`).
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardflow.llm.word_tokens import Words, portions, sums, token_ids
from wardflow.session import checkpoint_dir, cut

END = 2
LENGTH = 1024
#: A file is closed once it has so many tokens.
FILE_TOKENS = 1 << 22
#: Sequences of one record batch.
BATCH = 256
#: An Arrow file begins and ends with these bytes.
MAGIC = b"ARROW1"


# --------------------------------------------------------------------------- writing

def arrow_file(ids: np.ndarray, doc_ids: pa.Array, sizes: np.ndarray, length: int, place: str) -> bytes:
    """The file of documents whose tokens lie end to end in `ids`; `place` is kept as its place among all files."""
    rows = -(-len(ids) // length)
    padded = np.full(rows * length, END, ids.dtype)
    padded[: len(ids)] = ids
    starts = np.cumsum(sizes) - sizes
    offsets = pa.array(np.searchsorted(starts, np.arange(rows + 1) * length), pa.int32())
    table = pa.table({
        "ids": pa.FixedSizeListArray.from_arrays(padded, length),
        "mask": pa.FixedSizeListArray.from_arrays(np.arange(len(padded)) < len(ids), length),
        "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
        "doc_starts": pa.ListArray.from_arrays(offsets, pa.array(starts % length, pa.int32())),
    }).replace_schema_metadata({"place": place})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=BATCH)
    return sink.getvalue().to_pybytes()


#: Latin letters but for U+0130, the only one that has a mark of its own when small.
LATIN = r"A-Za-zªµºÀ-ÖØ-öø-\u012f\u0131-\u024f"
#: Any character that may change when a text is normalized, case aside, or change one beside it.
OTHERS = re.compile(r"[^\0-\u012f\u0131-\u024f\u2010-\u2027]")
#: Punctuation between a letter and white space.
STOP = re.compile(rf"([!-/:-@\[-`{{-~](?<=[{LATIN}].)[!-/:-@\[-`{{-~]*)(?=\s)")


class Encoder:
    """Encodes texts with a tokenizer file that drops white space, so that it reads every word by itself."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self._tokenizer = one = Tokenizer.from_file(path)
        self._special = [token.content.lower() for token in one.get_added_tokens_decoder().values()]
        #: Whether case does not matter, and a word and the punctuation after it are read one by one.
        self._plain = bool(one.normalizer and one.pre_tokenizer and one.normalizer.normalize_str("Àb.!") == "àb.!"
                           and [part for part, _ in one.pre_tokenizer.pre_tokenize_str("ab.!")] == ["ab", ".!"])
        #: How the tokenizer's model spells the small letters of LATIN.
        self._spelling = {ord(x): one.pre_tokenizer.pre_tokenize_str(x)[0][0]
                          for x in map(chr, range(0x250)) if x.isalpha() and x.islower()} if self._plain else {}
        self.dtype = np.uint16 if one.get_vocab_size() <= 1 << 16 else np.uint32
        self._words = Words(self._encode)

    def _encode(self, words: list[str]) -> tuple[list[list[int]]]:
        letters = {word: word if word.isascii() else word.translate(self._spelling) for word in words
                   if self._plain and word.isalpha() and word.islower() and not OTHERS.search(word)}
        return (token_ids(self._tokenizer, words, letters),)

    def _split(self, text: str) -> list[str]:
        if self._plain:
            small = text.lower()
            # The names of special tokens count only as they are written.
            if not any(name in small for name in self._special):
                text = STOP.sub(r" \1", small if text.isascii() or not OTHERS.search(text) else text)
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts end to end, and how many each has."""
        found = [self._split(text or "") for text in texts]
        [(ids, sizes)] = self._words.take([*chain.from_iterable(found)])
        return ids.astype(self.dtype), sums(sizes, np.array([*map(len, found)], np.int64))


def _files(batches: Iterable[pa.RecordBatch], tokenizer: str, length: int, file_tokens: int) -> Iterator[pa.RecordBatch]:
    """One row for each file of this task's documents, without the file's last bytes (see `write_token_files`)."""
    encoder, task = Encoder(tokenizer), TaskContext.get().partitionId()
    held: list[tuple] = []
    number = count()

    def closed() -> pa.RecordBatch:
        ids, doc_ids, sizes = zip(*held, strict=True)
        held.clear()
        file = arrow_file(np.concatenate(ids), pa.concat_arrays(doc_ids), np.concatenate(sizes), length,
                          f"{task:010}-{next(number):010}")
        return pa.RecordBatch.from_arrays([pa.array([file.removesuffix(MAGIC)], pa.binary())], ["file"])

    for batch in portions(batches):
        ids, sizes = encoder.encode(batch.column("text").to_pylist())
        held.append((np.insert(ids, np.cumsum(sizes), END), batch.column("doc_id"), sizes + 1))
        if sum(len(x[0]) for x in held) >= file_tokens:
            yield closed()
    if held:
        yield closed()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, length: int = LENGTH,
                      file_tokens: int = FILE_TOKENS) -> None:
    """Writes every whole text's token ids and an end id, in ascending order of doc_id, to the new folder `path`.

    `tokenizer` is a file of the tokenizers library, on every executor, whose tokenizer drops
    white space; special tokens are not added.  docs: doc_id, text; other columns are left
    out.  Null and empty texts have the end id alone.  Null ids come first, and rows that
    share an id are ordered by their texts' hashes; repeated rows are all written.  An empty
    table gives an empty folder.

    Documents are dealt to tasks by ranges of their ids, and each task writes files of its
    own, so nothing but the texts is shuffled.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "text_hash"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    rows = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("doc_id", "text")
    files = rows.mapInArrow(partial(_files, tokenizer=tokenizer, length=length, file_tokens=file_tokens), "file binary")
    # Executors reach the cluster's store through Spark's writers only.  The text writer puts a
    # row's bytes into a file as they are and ends them with the separator, here the bytes that
    # end every Arrow file.
    files.select(F.col("file").cast("string")).write.options(
        lineSep=MAGIC.decode(), maxRecordsPerFile=1, compression="none").text(path)


# --------------------------------------------------------------------------- reading

class Sequences:
    """The sequences in a folder of token files on this machine, mapped into memory.

    `sequences[i]` is the i-th sequence's ids, as a numpy array, and mask, as an Arrow array of
    bits; neither is copied.
    """

    def __init__(self, folder: str) -> None:
        files = [pa.ipc.open_file(pa.memory_map(str(x))) for x in Path(folder).glob("part-*") if x.stat().st_size]
        files.sort(key=lambda file: file.schema.metadata[b"place"])
        self._batches = [file.get_batch(i) for file in files for i in range(file.num_record_batches)]
        self._ends = np.cumsum([len(batch) for batch in self._batches], dtype=np.int64)

    def __len__(self) -> int:
        return int(self._ends[-1]) if len(self._ends) else 0

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= i < len(self):
            raise IndexError(i)
        which = int(np.searchsorted(self._ends, i, side="right"))
        batch = self._batches[which]
        row = i - int(self._ends[which]) + len(batch)
        return batch.column("ids")[row].values.to_numpy(zero_copy_only=True), batch.column("mask")[row].values


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            if not content.as_buffer():
                continue
            file = pa.ipc.open_file(content.as_buffer())
            table, place = file.read_all().combine_chunks(), file.schema.metadata[b"place"].decode()
            ids, mask, doc_ids, starts = (column.chunk(0) for column in table.columns)
            row = np.repeat(np.arange(len(table)), np.diff(starts.offsets.to_numpy()))
            begins = row * ids.type.list_size + starts.flatten().to_numpy()
            ids, end = ids.flatten().to_numpy().astype("<u4"), mask.flatten().true_count
            ends = np.r_[begins[1:], end]
            yield pa.RecordBatch.from_arrays([
                pa.array([place] * len(begins), pa.string()), doc_ids.flatten(), pa.array(begins, pa.int64()),
                pa.array(ends - begins, pa.int64()),
                pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begins, ends, strict=True)], pa.int64()),
            ], ["place", "doc_id", "begin", "n_tokens", "ids_crc32"])


def written_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files, read from any store that Spark can reach.

    doc_id, start (tokens of all documents before it), n_tokens (with the end id), and
    ids_crc32 (of its ids as little-endian 32-bit integers).
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    docs = cut(files.mapInArrow(_documents, "place string, doc_id long, begin long, n_tokens long, ids_crc32 long"))
    # One row for each file.
    sizes = docs.groupBy("place").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("place", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return docs.join(sizes, "place").select(
        "doc_id", (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def token_file_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the documents in `folder` as token files and returns what the files say of each.

    The files stay in a new folder below the cluster's checkpoint folder.  `tokenizers` is the
    folder of word_bpe_49k.json, by default TOKENIZER_DIR.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/wardflow-tokens/{uuid.uuid4().hex}"
    tokenizer = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer)
    return written_documents(spark, path)
