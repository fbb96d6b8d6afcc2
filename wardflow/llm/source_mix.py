"""Mixing the sources of a corpus to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.rows import ROW, addressed, packed
from wardflow.session import cut

#: Sources weigh these in turn, in code point order.
WEIGHTS = (1, 2, 3)
#: No text is taken more often than this.
MOST_COPIES = 3
#: Size classes to a doubling of the size; documents ranked together when a sample is cut off.
CLASSES, RANKED = 8, 1000


def words(text: str | Column) -> Column:
    """The number of words in a text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """`sizes` (source, source_size) plus target: the words the mix wants of each source.

    The targets share the size of all sources by weight.  One that exceeds `most` times
    its source stops there, and the others share what is left over.  In the order of
    their limits per weight, a source stops if its limit is below the share it gets
    when all before it have stopped.
    """
    rows = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name, by_limit = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy(F.col("limit") / F.col("weight"), "source")

    def total(column):
        return F.sum(column).over(rows)

    def remaining(column):
        earlier = F.sum(column).over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
        return total("source_size" if column == "limit" else column) - F.coalesce(earlier, F.lit(0.0))

    def running(column):
        return total("source_size" if column == "limit" else column) - total(F.when(F.col("stops"), F.col(column)).otherwise(0.0))

    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double")).withColumn(
        "limit", F.col("source_size") * float(most))
    judged = ranked.withColumn("stops", F.col("limit") < F.col("weight") * remaining("limit") / remaining("weight"))
    share = F.col("weight") * running("limit") / running("weight")
    return judged.withColumn("target", F.when(F.col("stops"), F.col("limit")).otherwise(F.least("limit", share))).select(
        *sizes.columns, "target")


def sample_sizes(classes: list, part: float) -> list[tuple[int, int]]:
    """How many documents of each class (class, n, words) make up `part` of all words.

    Largest documents first; what rounding takes too much or too little is made good by
    the next class.
    """
    owed, out = 0.0, []
    for number, n, size in sorted(map(tuple, classes), reverse=True):
        owed += part * size
        quota = min(n, max(0, round(owed * n / size)))
        owed -= quota * size / n
        out.append((number, quota))
    return out


def inclusion(sizes: DataFrame) -> DataFrame:
    """`sizes` (of, class, size, n, quota) plus certain, odds, draws and among.

    The chance of a document is the quota of its class times its share of the words there.
    Where that reaches 1 the document is certain, and the others share what the certain ones
    leave of the quota: `draws` documents `among` so many.  `odds` are chance / (1 - chance),
    null if nothing is left to draw.
    """
    group = Window.partitionBy("of", "class")
    by_size = group.orderBy(F.desc("size"))
    larger = F.coalesce(F.sum("n").over(by_size.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    words_left = F.sum(F.col("n") * F.col("size")).over(by_size.rowsBetween(0, Window.unboundedFollowing))
    judged = sizes.withColumn("certain", (F.col("quota") - larger) * F.col("size") >= words_left)
    rest = F.when(~F.col("certain"), F.col("n")).otherwise(0)
    drawn = judged.withColumns({
        "draws": F.col("quota") - F.sum(F.col("n") - rest).over(group), "among": F.sum(rest).over(group),
        "words": F.sum(rest * F.col("size")).over(group)})
    share = F.col("draws") * F.col("size")
    return drawn.withColumn("odds", F.when(~F.col("certain") & (F.col("draws") > 0), share / (F.col("words") - share))).drop("words")


def mixed(docs: DataFrame, seed: int = 1, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How many copies of each row of `docs` (doc_id, text, source) the mix takes.

    Every document of a source is first taken as many whole times as its target holds the
    source.  The rest is a sample of fixed size: within classes of similar size,
    documents are ranked by random odds divided by inclusion odds, which grow with the
    size, and the first ones are taken.  Returns the row's address, doc_id, size (words),
    source_size, target and copies.  Null texts have no words; null sources form one
    source; rows equal in id and text are drawn together; the same table and seed give
    the same mix; an empty table gives no rows.
    """
    texts = addressed(docs.select(F.col("doc_id").cast("long"), "text", F.col("source").cast("string")))
    chance = (F.shiftrightunsigned(F.xxhash64(*ROW, F.lit(seed)), 11) + 0.5) / float(2**53)
    size_class = F.when(F.col("size") > 0, F.floor(F.log2("size") * CLASSES)).otherwise(-1).cast("int")
    rows = cut(texts.select(
        *ROW, "doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("of"),
        words("text").alias("size"), chance.alias("chance")).withColumn("class", size_class))

    classes = rows.groupBy("source", "of", "class").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    sources = classes.groupBy("source", "of").agg(
        F.sum("words").alias("source_size"),
        F.collect_list(F.when(F.col("class") >= 0, F.struct("class", "n", "words"))).alias("classes"))
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    quotas = F.udf(sample_sizes, "array<struct<class: int, quota: long>>")
    plan = cut(targets(sources, weights, most).withColumn("whole", F.floor(times)).select(
        "of", "source_size", "target", "whole", F.inline_outer(quotas("classes", times - F.col("whole")))))
    group = ["of", "class"]
    sizes = rows.where("size > 0").groupBy(*group, "size").agg(F.count("*").alias("n"))
    chances = cut(inclusion(sizes.join(plan.where("quota > 0").select(*group, "quota"), group)))

    # Random odds by inclusion odds, as a share between 0 and 1 that is spread over ranges of about RANKED documents.
    typical = F.col("draws") / (F.col("among") - F.col("draws"))
    odds = F.col("chance") / (1 - F.col("chance")) * typical / F.col("odds")
    drawn = rows.join(chances.where("odds is not null"), [*group, "size"]).withColumn("rank", odds / (1 + odds)).withColumn(
        "range", F.floor(F.col("rank") * F.ceil(F.col("among") / RANKED)))
    before = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = drawn.groupBy(*group, "range", "draws").agg(F.count("*").alias("here")).withColumn(
        "missing", F.col("draws") - F.coalesce(F.sum("here").over(before), F.lit(0))).where("missing between 1 and here")
    place = F.row_number().over(Window.partitionBy(*group).orderBy("rank"))
    ends = drawn.select(*group, "range", "rank").join(last.select(*group, "range", "missing"), [*group, "range"]).withColumn(
        "place", place).where("place = missing").select(*group, F.col("rank").alias("end"))

    totals = plan.select("of", "source_size", "target", "whole").dropDuplicates(["of"])
    limits = cut(chances.join(ends, group, "left").where("certain or end is not null").drop("n", "quota"))
    sampled = F.when(F.col("certain") | (F.col("odds").isNotNull() & (odds / (1 + odds) <= F.col("end"))), 1).otherwise(0)
    return limits.join(rows, [*group, "size"], "right").join(totals, "of", "left").select(
        *ROW, "doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"),
        (F.coalesce("whole", F.lit(0)) + sampled).alias("copies"))


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix, repeated as often as it takes them; all columns stay."""
    copies = mixed(docs, **options).where("copies > 0").select(*ROW, "copies").dropDuplicates(ROW)
    return packed(docs).join(copies, ROW).select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of every document."""
    return mixed(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
