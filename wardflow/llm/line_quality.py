"""Quality rules for documents, among them how widely their lines are shared."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardflow.llm.rows import ROW, TEXT_HASH, addressed, packed
from wardflow.session import cut

#: A document needs so many words, and at most this share of them in repeated 3-word windows.
MIN_WORDS, MAX_REPEATED = 50, 0.5
#: A line in more different documents of one host than this is boilerplate.
MAX_DOCUMENTS = 100
#: A document is depleted if less than this share of its words is left.
MIN_LEFT = 0.3
#: The rows of a common line are joined with their verdict in so many groups.
SALTS = 16

SPACE, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
_DIGITS = re.compile("[0-9]+")

_FACTS = pa.schema([
    ("_row_id", pa.int64()), ("_row_text_hash", pa.int64()), ("host", pa.string()), ("doc_id", pa.int64()),
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()),
    ("lines", pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int32())]))),
])
_FACTS_SQL = (
    "_row_id long, _row_text_hash long, host string, doc_id long, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, "
    "lines array<struct<line: long, words: int>>"
)


def plain(line: str) -> bytes:
    """A line regardless of case, spacing and numbers."""
    return b" ".join(_DIGITS.sub("0", line.lower()).encode().split())


def line_hash(line: str) -> int:
    return xxhash.xxh3_64_intdigest(plain(line)) - 2**63


def repeated_words(words: list) -> int:
    """Words that lie in a window of three found at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def facts(text: str) -> tuple:
    """The base figures of a text, and its different lines with their words."""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    sizes: Counter[bytes] = Counter()
    for line, times in Counter(lines).items():
        sizes[plain(line)] += len(line.encode().split()) * times
    found = [{"line": xxhash.xxh3_64_intdigest(line) - 2**63, "words": n} for line, n in sizes.items()]
    return (
        len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words), found,
    )


def _read(batches):
    for batch in batches:
        *keys, texts = (c.to_pylist() for c in batch.columns)
        columns = list(zip(*(facts(t or "") for t in texts), strict=True)) or [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([*keys, *columns], _FACTS, strict=True)], schema=_FACTS)


def lost_words(read: DataFrame, max_documents: int) -> DataFrame:
    """Per row with boilerplate: n_common_words and common_lines, of lines in more than `max_documents` texts of its host.

    `read` has the row's address, host and lines.  Equal texts of a host count once.
    """
    lines = read.select(*ROW, "host", F.inline("lines"))
    texts = lines.select("host", "line", TEXT_HASH).distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
    common = texts.where(F.col("n") > max_documents).select(
        "host", "line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    dealt = lines.withColumn("salt", F.pmod(F.xxhash64(*ROW), F.lit(SALTS)).cast("int"))
    return dealt.join(common, ["host", "line", "salt"]).dropDuplicates([*ROW, "line"]).groupBy(*ROW).agg(
        F.sum("words").alias("n_common_words"), F.collect_list("line").alias("common_lines"))


def judged(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS, min_left: float = MIN_LEFT) -> DataFrame:
    """The verdict on every row of `docs` (doc_id, text and the column `host`).

    The documents that hold a line are counted per host.  A line in more than
    `max_documents` different ones is boilerplate.  Documents fail that are short, repeat themselves, or keep less than
    `min_left` of their words without boilerplate.  Returns the row's address, doc_id,
    the base figures, base_failed, n_common_words, common_lines (hashes) and kept.  A
    null text has no words and fails; null hosts form one host; repeated rows count as one
    document; an empty table gives no rows.
    """
    texts = addressed(docs.select(F.col("doc_id").cast("long"), "text", F.col(host).cast("string").alias("host")))
    read = cut(texts.select(*ROW, "host", "doc_id", "text").mapInArrow(_read, _FACTS_SQL))
    # Null hosts are kept apart from empty ones.
    hosts = read.withColumn("host", F.coalesce(F.concat(F.lit("="), "host"), F.lit("")))
    lost = lost_words(hosts, max_documents)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.col("n_common_words")
    return read.drop("lines", "host").join(lost, ROW, "left").fillna(0, ["n_common_words"]).withColumn(
        "base_failed", failed).withColumn("kept", ~failed & (left >= min_left * F.col("n_words")))


@F.pandas_udf(StringType())
def _strip(texts: pd.Series, common: pd.Series) -> pd.Series:
    """The texts without the lines whose hashes are given."""
    out = []
    for text, gone in zip(texts, common, strict=True):
        if gone is not None and len(gone):
            gone = set(gone.tolist())
            text = "\n".join(x for x in text.split("\n") if not x.strip(SPACE) or line_hash(x) not in gone)
        out.append(text)
    return pd.Series(out, dtype=object)


def passing(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The rows of `docs` that pass, all columns kept, with boilerplate lines cut from their text."""
    verdicts = judged(docs, host, **limits).where("kept").select(*ROW, "common_lines").dropDuplicates(ROW)
    row = F.col("_row").withField("text", _strip("_text", "common_lines"))
    return packed(docs).join(verdicts, ROW).select(row.alias("_row")).select("_row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality figures and the verdict for every document."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_common_words")
