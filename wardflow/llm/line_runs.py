"""Removal of repeated runs of lines by a suffix array over line ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.sequence import number_rows
from wardflow.llm.rows import ROW, addressed
from wardflow.session import cut

#: A run has so many lines and words at least.
MIN_LINES, MIN_WORDS = 1, 20

WORD = r"[^\x20\x09-\x0D]+"


def line_ids(texts: DataFrame) -> DataFrame:
    """Every line with words in `texts` (row address, text): place among them, line number, id, words."""
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(
        i.alias("number"), F.xxhash64(x).alias("id"), F.regexp_count(x, F.lit(WORD)).alias("words")))
    place = F.posexplode(F.filter(lines, lambda x: x.words > 0)).alias("place", "line")
    return texts.select(*ROW, place).select(*ROW, "place", "line.*")


def shortest_runs(lines: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """The shortest runs of `lines` that count, from every line on and back from every line.

    Every longer run is made up of these.  `lines` has row address, place and words;
    returns row address, start (a place), size (in lines).
    """
    document = Window.partitionBy(*ROW).orderBy("place")
    stretch = [*ROW, "stretch"]
    placed = lines.select(*ROW, "place", "words", (F.col("place") - F.row_number().over(document)).alias("stretch")).withColumn(
        "end", F.sum("words").over(Window.partitionBy(*stretch).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)))
    # Every line has a word, so these frames have `min_words` lines at most.
    onward = Window.partitionBy(*stretch).orderBy("begin").rangeBetween(0, min_words - 1)
    back = Window.partitionBy(*stretch).orderBy("end").rangeBetween(1 - min_words, 0)
    sized = placed.withColumn("begin", F.col("end") - F.col("words")).select(
        *ROW, "place", F.count("*").over(onward).alias("onward"), F.sum("words").over(onward).alias("words_onward"),
        F.count("*").over(back).alias("back"), F.sum("words").over(back).alias("words_back"))
    size, size_back = (F.greatest(F.col(x), F.lit(min_lines)).cast("int") for x in ("onward", "back"))
    runs = F.array(
        F.when(F.col("words_onward") >= min_words, F.struct(F.col("place").alias("start"), size.alias("size"))),
        F.when(F.col("words_back") >= min_words, F.struct((F.col("place") - size_back + 1).alias("start"), size_back.alias("size"))))
    return sized.select(*ROW, F.inline(F.array_distinct(F.array_compact(runs))))


def doubled(ranks: DataFrame, length: int) -> DataFrame:
    """The ranks of suffixes by twice as many lines as the `length` that `ranks` compares.

    The rank of a suffix by its first lines and that of the suffix `length` lines further on
    give its rank by both.  Suffixes whose first lines occur nowhere else have found their
    place in the suffix array and are left out.
    """
    further = F.max("rank").over(Window.partitionBy(*ROW).orderBy("place").rangeBetween(length, length))
    pairs = cut(ranks.withColumn("next", further).where("next is not null"))
    shared = pairs.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1")
    names = number_rows(shared.select("rank", "next"), ["rank", "next"], name="name")
    return cut(pairs.join(names, ["rank", "next"]).select(*ROW, "place", F.col("name").alias("rank")))


def later_copies(runs: DataFrame, ranks: DataFrame, length: int) -> DataFrame:
    """Those of `runs` (of `length` lines to less than twice as many) that stand in an earlier place too.

    Two runs of one size are equal if the ranks of their first and of their last `length` lines are.
    """
    first = ranks.select(*ROW, F.col("place").alias("start"), F.col("rank").alias("head"))
    last = ranks.select(*ROW, F.col("place").alias("tail_start"), F.col("rank").alias("tail"))
    ranked = cut(runs.withColumn("tail_start", F.col("start") + F.col("size") - length).join(first, [*ROW, "start"]).join(
        last, [*ROW, "tail_start"]).drop("tail_start"))
    here, name = F.struct(*ROW, "start"), ["size", "head", "tail"]
    earliest = ranked.groupBy(*name).agg(F.min(here).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    return ranked.join(earliest, name).where(here != F.col("earliest")).select(*ROW, "start", "size")


def repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """The later copies of repeated runs in `docs`: row address, first and last line number."""
    lines = cut(line_ids(addressed(docs.select("doc_id", "text"))))
    counts = lines.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    common = cut(lines.join(counts, "id").dropDuplicates([*ROW, "place"]))
    runs = cut(shortest_runs(common, min_lines, min_words))
    longest = runs.agg(F.max("size")).first()[0] or 1
    ranks, length = common.select(*ROW, "place", F.col("id").alias("rank")), 1
    later = later_copies(runs.where("size = 1"), ranks, length)
    while 2 * length <= longest:
        ranks, length = doubled(ranks, length), 2 * length
        later = later.union(later_copies(runs.where(F.col("size").between(length, 2 * length - 1)), ranks, length))
    covered = later.select(*ROW, F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("place")).distinct()
    run = F.col("place") - F.row_number().over(Window.partitionBy(*ROW).orderBy("place"))
    return covered.join(common.select(*ROW, "place", "number"), [*ROW, "place"]).withColumn("run", run).groupBy(*ROW, "run").agg(
        F.min("number").alias("first"), F.max("number").alias("last")).drop("run")


def remove_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Deletes every line run that stands in an earlier place of the corpus too.

    `docs` has doc_id and text; the order is that of the ids, then of the lines.  A run
    is as long as it can be, and has `min_lines` lines and `min_words` words at least in
    either place; lines without words are not compared and go if those around them go.  Returns a row
    per row: doc_id, text (what is left), n_lines, n_removed.  Null texts stay null and
    have no lines; rows equal in id and text are one document and keep the same lines;
    null ids come first; an empty table gives no rows.
    """
    runs = repeated_runs(docs, min_lines, min_words).groupBy(*ROW).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists("runs", lambda r: i.between(r.first, r.last)))
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r.last - r.first + 1)
    return addressed(docs.select("doc_id", "text")).join(runs, ROW, "left").select(
        "doc_id", F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(removed, F.lit(0)).alias("n_removed"))


def repeated_runs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that earlier documents have."""
    return remove_repeated_runs(spark.read.parquet(f"{folder}/documents.parquet"))
