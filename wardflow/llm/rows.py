"""Addressing table rows whose ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a null id in joins.
NO_ID = -(2**63)
ID, TEXT_HASH = "_row_id", "_row_text_hash"
ROW = [ID, TEXT_HASH]


def addressed(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`df` plus the columns of ROW, which are never null.

    Rows equal in id and text share an address, so a decision joined back on it
    reaches all of them.
    """
    return df.withColumns({
        ID: F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)),
        TEXT_HASH: F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))),
    })


def packed(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of ROW, `_text`, and the whole row in `_row`, so that no name of the table can clash."""
    row = df.select(F.struct("*").alias("_row"))
    return addressed(row.withColumn("_text", F.col(f"_row.{text_col}")), f"_row.{id_col}", "_text")
