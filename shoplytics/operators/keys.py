"""Dense surrogate keys 1..N in a column's sort order, computed without a single-task window.

A plain ``row_number() OVER (ORDER BY id)`` pulls the whole table through one task.  Instead:

1. range-partition the rows on (id, tie-breakers, row tag) and sort within partitions, so
   partition i holds the i-th slice of the global order and a hot id spreads over several
   partitions (the row tag keeps even exact repeats splittable);
2. write the rows with their partition index and their position inside it, so both are stable
   for every later read (and survive lost executors);
3. count rows per partition (one tiny aggregate, one row per partition), turn the counts into
   starting offsets, and broadcast that partition-count-sized table back;
4. key = offset of the partition + position inside it + 1.

Ties on the id are broken by the remaining columns, so the numbering is deterministic up to
exact repeats, which are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import kept

_ROW_TAG = "__row_tag"
_PART = "__part"
_POS = "__pos"
_OFFSET = "__offset"
_COUNT = "__rows"


def with_dense_key(df: DataFrame, order_col: str, key_col: str, tie_breakers: list[str] | None = None) -> DataFrame:
    """Prepend ``key_col`` (bigint, 1..N without gaps) ordered by ``order_col`` ascending, NULLs last."""
    columns = df.columns
    ties = tie_breakers if tie_breakers is not None else [c for c in columns if c != order_col]
    ordering = [F.col(order_col).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ties] + [F.col(_ROW_TAG)]

    ranged = (
        df.withColumn(_ROW_TAG, F.monotonically_increasing_id())
        .repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
    )
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = kept(ranged.select(*columns, F.spark_partition_id().alias(_PART), position.alias(_POS)), "keyed")
    sizes = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum(_COUNT).over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    keyed = placed.join(F.broadcast(offsets), _PART)
    return keyed.select((F.col(_OFFSET) + F.col(_POS) + 1).cast("long").alias(key_col), *columns)
