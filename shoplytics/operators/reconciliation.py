"""Where raw line revenue is lost, or counted more than once, on its way to the monthly mart.

Lines are flagged and added up per order before they meet the order headers, so all stages come
from one pass over the lines, and a hot or missing order id is one row in that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.columns import REVENUE, line_revenue
from shoplytics.operators.warehouse import Star
from shoplytics.schemas import RawTables

STAGES = ("raw", "known_product", "known_order", "known_customer", "order_fact", "monthly_mart")


def _keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def _stage(name: str, lines, revenue, condition=None) -> list:
    """Columns {name}_lines and {name}_revenue: sums over the rows that meet ``condition``."""
    kept = (lambda c: c) if condition is None else (lambda c: F.when(condition, c))
    total = lambda c: F.coalesce(F.sum(kept(c)), F.lit(0))
    return [total(lines).cast("long").alias(f"{name}_lines"), total(revenue).cast(REVENUE).alias(f"{name}_revenue")]


def _line_stages(raw: RawTables) -> DataFrame:
    """One row with the lines and revenue of the first four stages."""
    flagged = raw.items.select("order_id", "product_id", line_revenue().alias("revenue")).join(
        _keys(raw.products, "product_id", "known"), "product_id", "left"
    )
    per_order = flagged.groupBy("order_id").agg(
        *_stage("all", F.lit(1), F.col("revenue")), *_stage("sold", F.lit(1), F.col("revenue"), F.col("known"))
    )
    orders = (
        raw.orders.where(F.col("order_id").isNotNull())
        .join(_keys(raw.customers, "customer_id", "known"), "customer_id", "left")
        .groupBy("order_id")
        .agg(F.coalesce(F.bool_or("known"), F.lit(False)).alias("has_customer"))
    )
    sold = F.col("sold_lines"), F.col("sold_revenue")
    return per_order.join(orders, "order_id", "left").agg(
        *_stage("raw", F.col("all_lines"), F.col("all_revenue")),
        *_stage("known_product", *sold),
        *_stage("known_order", *sold, F.col("has_customer").isNotNull()),
        *_stage("known_customer", *sold, F.col("has_customer")),
    )


def revenue_reconciliation(raw: RawTables) -> DataFrame:
    """step, stage, lines, revenue, from all raw lines to those that the monthly mart covers.

    The first four stages count every line once.  The order fact counts a line again for each repeat
    of its product, order or customer id, so a rise at step 5 points to repeated ids.
    """
    published = F.col("date_key").isNotNull() & (F.col("status") != "Cancelled")
    fact = Star(raw).order_fact_unkeyed.agg(
        *_stage("order_fact", F.col("item_count"), F.col("revenue")),
        *_stage("monthly_mart", F.col("item_count"), F.col("revenue"), published),
    )
    rows = []
    for totals, stages in ((_line_stages(raw), STAGES[:4]), (fact, STAGES[4:])):
        pairs = [
            F.struct(
                F.lit(STAGES.index(s) + 1).alias("step"), F.lit(s).alias("stage"),
                F.col(f"{s}_lines").alias("lines"), F.col(f"{s}_revenue").alias("revenue"),
            )
            for s in stages
        ]
        rows.append(totals.select(F.inline(F.array(*pairs))))
    return rows[0].unionByName(rows[1])
