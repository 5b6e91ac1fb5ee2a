"""The dashboard's panels for every month at once, read from a written warehouse.

Each month's figures are those of the single panels with that month as the date range, but all
months are computed in one pass.  Lines are added up by order month and product key before they
meet the product dimension, so a best seller reaches that join as a few partial sums.  The months of
each order are exchanged once, both to count orders and to date their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.columns import ratio_or_zero, year_month
from shoplytics.operators import analytics as an
from shoplytics.operators.warehouse import by_order
from shoplytics.schemas import Warehouse


def _entries(df: DataFrame, panel: str, label: str, value: str) -> DataFrame:
    return df.select("year_month", F.lit(panel).alias("panel"), F.col(label).alias("label"), F.col(value).cast("double").alias("value"))


def _order_months(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, year_month) pairs, exchanged by order before they are grouped."""
    return an.order_months(by_order(orders.select("order_id", "year_month")))


def _kpis(orders: DataFrame) -> DataFrame:
    """revenue, orders, aov and margin of each month."""
    sums = orders.groupBy("year_month").agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    counts = _order_months(orders).groupBy("year_month").agg(F.count(F.lit(1)).alias("orders"))
    # Not a join: its null checks would make these months another exchange than the one that dates the lines.
    totals = sums.unionByName(counts, allowMissingColumns=True).groupBy("year_month").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.sum("profit").alias("_profit"),
    )
    values = totals.select(
        "year_month",
        F.col("revenue").cast("double"),
        F.col("orders").cast("double"),
        ratio_or_zero("revenue", "orders").alias("aov"),
        ratio_or_zero("_profit", "revenue").alias("margin"),
    )
    return _entries(values.unpivot("year_month", values.columns[1:], "label", "value"), "kpi", "label", "value")


def _payments(orders: DataFrame) -> DataFrame:
    known = orders.where(F.col("payment_method").isNotNull())
    return _entries(known.groupBy("year_month", "payment_method").agg(F.sum("revenue").alias("revenue")), "payment", "payment_method", "revenue")


def _product_revenue(warehouse: Warehouse, sold_orders: DataFrame) -> DataFrame:
    """Line revenue per month, category and product name.  A line counts once in each month its order has."""
    sold = warehouse.fact_order_items.join(_order_months(sold_orders), "order_id")
    by_key = sold.groupBy("year_month", "product_key").agg(F.sum("line_revenue").alias("revenue"))
    catalog = warehouse.dim_products.where(F.col("category").isNotNull()).select("product_key", "category", "product_name")
    return by_key.join(catalog, "product_key").groupBy("year_month", "category", "product_name").agg(F.sum("revenue").alias("revenue"))


def monthly_report_pack(warehouse: Warehouse, statuses=an.DEFAULT_STATUSES, top_k: int = 10) -> DataFrame:
    """year_month, panel, label, value for each month with a selected order.

    ``kpi`` has revenue, orders, aov and margin; ``category``, ``product`` (the month's ``top_k``) and
    ``payment`` have the revenue of each label, null where no line has one.
    """
    dated = warehouse.fact_orders.where(F.col("date_key").isNotNull()).withColumn("year_month", year_month("date_key"))
    orders = an.filter_orders(dated, an.SalesFilter(statuses=tuple(statuses)))
    # Where no cancelled order is selected, Spark sees that both uses of the orders' months are the same.
    products = _product_revenue(warehouse, orders.where(F.col("status") != "Cancelled") if "Cancelled" in statuses else orders)
    by_category = products.groupBy("year_month", "category").agg(F.sum("revenue").alias("revenue"))
    by_name = products.where(F.col("product_name").isNotNull()).groupBy("year_month", "product_name").agg(F.sum("revenue").alias("revenue"))
    best = Window.partitionBy("year_month").orderBy(F.desc_nulls_last("revenue"), "product_name")
    top = by_name.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_k)
    return (
        _kpis(orders)
        .unionByName(_entries(by_category, "category", "category", "revenue"))
        .unionByName(_entries(top, "product", "product_name", "revenue"))
        .unionByName(_payments(orders))
    )
