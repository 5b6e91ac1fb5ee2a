"""Repairing misspelled keys and labels before a warehouse is built from them.

Two texts match if they differ only in case and in blanks at their ends.  Every repair comes from counts
per distinct value, so a hot value is one row, and the list of repairs is as small as the misspellings are
few.  It is written first; the tables are then mended from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.columns import EMAIL_EXCLUDED
from shoplytics.operators.load import build_warehouse
from shoplytics.operators.quality import RELATIONS, VALID_STATUSES
from shoplytics.schemas import RawTables
from shoplytics.session import dealt, kept
from shoplytics.sources.raw import read_raw

_BLANK = f"[{EMAIL_EXCLUDED.removeprefix('@')}]+"

#: Columns whose values take the most frequent of their spellings.
SPELLED = (("customers", "city"), ("customers", "state"), ("products", "category"), ("shop_orders", "payment_method"))

#: Values of so many keys seldom repeat, so they are exchanged before they are counted; fewer are counted first.
MANY_KEYS = 1_000_000


def _form(text: Column) -> Column:
    """What matching texts have in common."""
    return F.lower(F.regexp_replace(text, rf"\A{_BLANK}|{_BLANK}\z", ""))


def _values(df: DataFrame, column: str) -> DataFrame:
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("old_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("form", _form(F.col("old_value")))


def reference_repairs(df: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """old_value, new_value, rows: values that are not in the only column of ``known`` but match exactly one there."""
    keys, values = known.toDF("old_value").where("old_value is not null"), df.select(column)
    parents = known.count()
    if parents > MANY_KEYS:
        rows = max(parents, df.count())
        keys, values = dealt(keys, rows, "old_value"), dealt(values, rows, column)
    unknown = kept(_values(values, column).join(keys.distinct(), "old_value", "left_anti"), "unmatched")
    # Only keys that match an unknown value are compared with each other.
    alike = known.toDF("new_value").withColumn("form", _form(F.col("new_value"))).join(unknown.select("form"), "form", "left_semi")
    single = alike.distinct().groupBy("form").agg(F.min("new_value").alias("new_value"), F.count(F.lit(1)).alias("matches"))
    return unknown.join(single.where("matches = 1"), "form").select("old_value", "new_value", "rows")


def spelling_repairs(df: DataFrame, column: str) -> DataFrame:
    """old_value, new_value, rows: values with a more frequent spelling; of equally frequent ones the least stays."""
    values = _values(df, column)
    best = values.groupBy("form").agg(F.min(F.struct(-F.col("rows"), "old_value"))["old_value"].alias("new_value"))
    return values.join(best, "form").where("old_value != new_value").select("old_value", "new_value", "rows")


def find_repairs(raw: RawTables) -> DataFrame:
    """table_name, column_name, old_value, new_value, rows of every value to change."""
    tables = raw.by_name()
    statuses = raw.orders.sparkSession.createDataFrame([(s,) for s in VALID_STATUSES], "status string")
    found = {(child, column): reference_repairs(tables[child], column, tables[parent].select(key)) for child, column, parent, key in RELATIONS}
    found["shop_orders", "status"] = reference_repairs(raw.orders, "status", statuses)
    found |= {(table, column): spelling_repairs(tables[table], column) for table, column in SPELLED}
    named = [df.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "*") for (t, c), df in found.items()]
    return reduce(DataFrame.unionByName, named)


def repaired(df: DataFrame, table: str, repairs: DataFrame) -> DataFrame:
    """``df`` with the repairs of its columns."""
    columns = [c for t, c in (*((child, fk) for child, fk, _, _ in RELATIONS), ("shop_orders", "status"), *SPELLED) if t == table]
    out = df
    for column in columns:
        own = repairs.where((F.col("table_name") == table) & (F.col("column_name") == column))
        own = own.select(F.col("old_value").alias(column), F.col("new_value").alias("_new"))
        out = out.join(own, column, "left").withColumn(column, F.coalesce("_new", column)).drop("_new")
    return out.select(*df.columns)


def load_repaired(raw: RawTables, repaired_root: str, warehouse_root: str) -> DataFrame:
    """Write the list of repairs and the repaired tables, build the warehouse from those, and return the list."""
    root, spark = repaired_root.rstrip("/"), raw.orders.sparkSession
    find_repairs(raw).write.parquet(f"{root}/repairs")
    repairs = spark.read.parquet(f"{root}/repairs")
    for name, table in raw.by_name().items():
        repaired(table, name, repairs).write.parquet(f"{root}/{name}.parquet")
    build_warehouse(read_raw(spark, root), warehouse_root)
    return repairs
