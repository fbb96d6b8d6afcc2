"""The differences between two states of a snapshot, for systems that follow it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import written
from wardflow.sources.schemas import ALL_TABLES
from wardflow.sources.tables import Tables


def _table_changes(old: DataFrame, new: DataFrame, name: str) -> DataFrame:
    fields = ALL_TABLES[name].fields
    key = fields[0].name

    def side(df: DataFrame, which: str) -> DataFrame:
        values = F.array(*(written(f.name, f.dataType) for f in fields))
        return df.select(F.col(key).alias("id"), values.alias(which))

    names = F.array(*(F.lit(f.name) for f in fields))
    # A side without the row has nulls only.
    rows = side(old, "old").join(side(new, "new"), "id", "full").filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id", F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated").alias("change"),
        F.explode(F.arrays_zip(names.alias("column_name"), *(
            F.coalesce(which, F.array_repeat(F.lit(None).cast("string"), len(fields))).alias(f"{which}_value")
            for which in ("old", "new")))).alias("cell"))
    return rows.select(F.lit(name).alias("table_name"), "id", "cell.column_name", "change", "cell.old_value", "cell.new_value").filter(
        ~F.col("old_value").eqNullSafe(F.col("new_value")))


def changes_between(old: Tables, new: dict[str, DataFrame]) -> DataFrame:
    """One row for every value of the tables in `new` that differs from `old`, rows matched by their first column.

    table_name, id, column_name, change ('inserted', 'deleted' or 'updated'), old_value and
    new_value as text.  A row that only one side has gives a row for each value that isn't null.
    """
    return reduce(DataFrame.unionByName, (_table_changes(old[name], rows, name) for name, rows in new.items()))
