"""Gapless numbers within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.corpus import stored

_FILE, _ROW, _OFFSET, _NUMBER = "__file", "__row", "__offset", "__number"


def numbered(df: DataFrame, group: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, which must not be null.

    The rows are written once.  A column that already has the name ``name`` is replaced.
    """
    return numbered_table(stored(df, "numbered"), group, F.col(group), name)


def numbered_table(table: DataFrame, group: str, value: Column, name: str) -> DataFrame:
    """Add ``group`` with ``value``, and ``name`` with a number within it, to a written ``table``.

    Each file numbers its own rows of a group, starting after the rows that earlier files hold, so no
    task sees more than one file's rows of a group.  Columns that already have these names are replaced.
    """
    others = [c for c in table.columns if c not in (group, name)]
    kept = table.select(
        *others, value.alias(group), F.col("_metadata.file_name").alias(_FILE), F.col("_metadata.row_index").alias(_ROW)
    )
    before = Window.partitionBy(group).orderBy(_FILE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        kept.groupBy(group, _FILE)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select(group, _FILE, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias(_OFFSET))
    )
    own = F.row_number().over(Window.partitionBy(group, _FILE).orderBy(_ROW)) - 1
    return (
        kept.withColumn(_NUMBER, own)
        .join(offsets, [group, _FILE])
        .select(*others, group, (F.col(_NUMBER) + F.col(_OFFSET)).cast("long").alias(name))
    )
