"""Approximate and sampled views for fast refreshes at scale.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), one small sketch per group,
  merged map-side: no shuffle of the distinct values themselves.
* Quantiles use the Greenwald-Khanna sketch behind ``percentile_approx``.
* Heavy hitters are counted with a grouped count (partial counts per partition), which is exact
  and as cheap as a sketch when the threshold is a share of all lines.
* The stratified sample takes the k ids of each month with the least seeded hash.  Spark keeps
  only the first k of every partition before it shuffles them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.columns import year_month

# Relative standard deviation of the HyperLogLog++ sketches (about 1%: well inside 5%).
DISTINCT_RSD = 0.01
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def approx_monthly_distinct(order_fact: DataFrame) -> DataFrame:
    """Estimated distinct orders and customers per month of the KPI mart (cancelled and undated rows out)."""
    kept = order_fact.where(
        F.col("date_key").isNotNull() & F.col("status").isNotNull() & (F.col("status") != F.lit("Cancelled"))
    )
    return kept.groupBy(year_month("date_key").alias("year_month")).agg(
        F.approx_count_distinct("order_id", DISTINCT_RSD).cast("double").alias("orders_estimate"),
        F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("double").alias("customers_estimate"),
    )


def approx_order_value_quantiles(selected_orders: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Approximate quantiles of order revenue (one value per row); no rows when there is none."""
    values = selected_orders.where(F.col("revenue").isNotNull()).select(F.col("revenue").cast("double").alias("v"))
    sketch = values.agg(
        F.percentile_approx("v", list(quantiles), QUANTILE_ACCURACY).alias("values"), F.count(F.lit(1)).alias("n")
    )
    pairs = sketch.where(F.col("n") > 0).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("values")))
        .alias("p")
    )
    return pairs.select(F.col("p.quantile").alias("quantile"), F.col("p.values").alias("value"))


def heavy_hitter_products(items: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Product ids carrying at least ``share`` of all lines with a non-null product id, with line counts."""
    counts = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines")).scalar()
    return counts.where(F.col("lines") >= total * F.lit(share)).select(
        "product_id", F.col("lines").cast("double").alias("lines_estimate")
    )


def _uniform(seed: int, col: str):
    """A uniform value in [0, 1) from a seeded 64-bit hash of ``col``: stable under repartitioning."""
    bits = F.xxhash64(F.lit(seed), F.col(col)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def stratified_order_sample(orders: DataFrame, k: int = 100, seed: int = 42) -> DataFrame:
    """min(k, m) distinct order ids per month, uniformly at random and reproducible for a seed."""
    ids = (
        orders.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
        .select(year_month("order_date").alias("year_month"), "order_id")
        .distinct()
        .withColumn("_u", _uniform(seed, "order_id"))
    )
    rank = F.row_number().over(Window.partitionBy("year_month").orderBy("_u", "order_id"))
    return ids.withColumn("_r", rank).where(F.col("_r") <= k).select("year_month", "order_id")
