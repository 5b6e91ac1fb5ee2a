"""Headline KPIs and exact distinct counts for every span of months, from small monthly totals.

Distinct orders and customers cannot be added up over months.  But an id counts in a span exactly
once in the first month of the span that holds it, so it is enough to know, for each month, how many of
its ids were last seen in each earlier month: a span's count sums those last seen before its start.

Below a root folder, ``totals`` holds these numbers and ``ids`` the ids of each month.  A new month is
matched with the stored ids, not with earlier orders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplytics.functions.columns import REVENUE, ratio_or_zero

_TOTALS = f"year_month string, seen_before string, orders long, customers long, revenue {REVENUE}, profit {REVENUE}, batch string"
_IDS = "kind string, id string, year_month string, batch string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def add_months(selected_orders: DataFrame, root: str) -> None:
    """Add the months of ``selected_orders``, which must come after all stored ones, to ``root``.

    customer_key must mean the same customer in every call.  A call that stops half way leaves the
    stored months as they were.
    """
    spark, root, batch = selected_orders.sparkSession, root.rstrip("/"), uuid.uuid4().hex
    totals = _stored(spark, f"{root}/totals", _TOTALS)
    last = totals.agg(F.max("year_month")).first()[0]
    first = selected_orders.agg(F.min("year_month")).first()[0]
    if last is not None and first is not None and first <= last:
        raise ValueError(f"{first} is not later than the stored months, which end with {last}")
    pairs = F.array(
        F.struct(F.lit("orders").alias("kind"), F.col("order_id").cast("string").alias("id")),
        F.struct(F.lit("customers").alias("kind"), F.col("customer_key").cast("string").alias("id")),
    )
    ids = selected_orders.select("year_month", F.inline(pairs)).where("id is not null").distinct()
    ids.select("kind", "id", "year_month", F.lit(batch).alias("batch")).write.mode("append").parquet(f"{root}/ids")
    finished = totals.select("batch").distinct()
    every = _stored(spark, f"{root}/ids", _IDS)
    known = every.join(finished, "batch", "left_semi").groupBy("kind", "id").agg(F.max("year_month").alias("stored"))
    own = Window.partitionBy("kind", "id").orderBy("year_month")
    seen = (
        every.where(F.col("batch") == batch)
        .withColumn("previous", F.lag("year_month").over(own))
        .join(known, ["kind", "id"], "left")
        .groupBy("year_month", F.coalesce("previous", "stored").alias("seen_before"))
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in ("orders", "customers")))
    )
    money = selected_orders.groupBy("year_month").agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    rows = seen.unionByName(money, allowMissingColumns=True).withColumn("batch", F.lit(batch))
    typed = [F.col(f.name).cast(f.dataType) for f in totals.schema.fields]
    rows.select(*typed).coalesce(1).write.mode("append").parquet(f"{root}/totals")


def month_span_kpis(spark: SparkSession, root: str) -> DataFrame:
    """first_month, last_month, revenue, orders, customers, aov and margin of every span of stored months.

    Reads the monthly totals only: at most one row for each pair of months.
    """
    totals = _stored(spark, f"{root.rstrip('/')}/totals", _TOTALS)
    months = totals.agg(F.array_sort(F.collect_set("year_month"))).scalar()
    new_in_span = (F.col("first_month") <= F.col("year_month")) & (F.col("first_month") > F.coalesce("seen_before", F.lit("")))
    names = ("orders", "customers", "revenue", "profit")
    per_month = (
        totals.withColumn("first_month", F.explode(months))
        .where(new_in_span)
        .groupBy("first_month", F.col("year_month").alias("last_month"))
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names))
    )
    so_far = Window.partitionBy("first_month").orderBy("last_month")
    sums = per_month.select("first_month", "last_month", *(F.sum(name).over(so_far).alias(name) for name in names))
    return sums.select(
        "first_month",
        "last_month",
        F.col("revenue").cast(REVENUE).alias("revenue"),
        "orders",
        "customers",
        ratio_or_zero("revenue", "orders").alias("aov"),
        ratio_or_zero("profit", "revenue").alias("margin"),
    )
