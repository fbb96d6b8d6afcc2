"""Snapshot tables from CSV and JSON text exports.

Every value is first read as the text that the file gives, then cast to its declared type.
A row in which a value does not fit is set aside with the reason, so nothing unreadable
turns into a null.  Commas, quotes, line breaks, outer spaces and empty text survive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardflow.sources.schemas import ALL_TABLES

CSV_FORM = {"header": True, "escape": '"', "lineSep": "\n", "nullValue": "",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Text forms keep microseconds, and nulls as such.
TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
JSON_FORM = {**TIMES, "ignoreNullFields": "false"}
#: The column with the text of a row that has no columns to read.
BROKEN = "_broken"


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-separated text with a header; null is nothing between the commas, empty text is \"\"."""
    df.write.mode("errorifexists").options(**CSV_FORM, **TIMES, emptyValue='""').csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """One JSON object for each row."""
    df.write.mode("errorifexists").options(**JSON_FORM).json(path)


def _texts(spark: SparkSession, path: str, name: str, form: str) -> DataFrame:
    """The table's columns as the file's texts, and BROKEN."""
    columns = ALL_TABLES[name].fieldNames()
    schema = StructType([StructField(c, StringType()) for c in [*columns, BROKEN]])
    reader = spark.read.schema(schema).option("columnNameOfCorruptRecord", BROKEN)
    if form == "json":
        return reader.json(path)
    # The parser takes empty text for null unless it stands for something that no text is.
    empty = uuid.uuid4().hex
    rows = reader.options(**CSV_FORM, multiLine=True, emptyValue=empty).csv(path)
    return rows.select(*(F.when(F.col(c) != empty, F.col(c)).when(F.col(c) == empty, "").alias(c) for c in columns), BROKEN)


def read_text_table(spark: SparkSession, path: str, name: str, form: str) -> DataFrame:
    """Each row of the `form` ('csv' or 'json') export of table `name` at `path`.

    `row` has the typed values, null if refused; `found` the file's texts by column, `broken`
    the whole text of a row that has no such columns; `reason` is null, 'unreadable_row', or
    'bad_value:' and the first column whose text does not fit its type.
    """
    fields = ALL_TABLES[name].fields
    texts = _texts(spark, path, name, form)
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in fields}
    reason: Column = F.when(F.col(BROKEN).isNotNull(), "unreadable_row")
    for column, value in typed.items():
        reason = reason.when(F.col(column).isNotNull() & value.isNull(), f"bad_value:{column}")
    return texts.select(
        F.when(reason.isNull(), F.struct(*(value.alias(column) for column, value in typed.items()))).alias("row"),
        F.struct(*typed).alias("found"), F.col(BROKEN).alias("broken"), reason.alias("reason"))
