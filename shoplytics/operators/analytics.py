"""Dashboard analytics over the serving frames: the filter selection and every grouped panel.

All functions are lazy DataFrame -> DataFrame transformations.  Grouped panels aggregate with
map-side partial aggregation, so a hot group (a best-selling product, a dominant payment
method) collapses to one partial row per input partition before the shuffle.  Shares are
computed against a one-row total rather than an unpartitioned window, so no step funnels the
data through a single task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.columns import COST, REVENUE, ratio, ratio_or_zero, year_month

DEFAULT_STATUSES = ("Delivered", "Returned")


@dataclass(frozen=True)
class SalesFilter:
    """One dashboard filter choice.

    ``start``/``end``: inclusive order-date bounds; ``None`` means the first/last served order
    date, which every served order satisfies.  ``statuses``: exact status strings.
    ``categories``: exact category strings for the line panels; ``None`` means every category
    that has a line (so a NULL category never matches).  An empty list selects nothing.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    statuses: tuple[str, ...] = DEFAULT_STATUSES
    categories: tuple[str, ...] | None = None


DEFAULT_FILTER = SalesFilter()


def _in(col: str, values) -> Column:
    """Exact membership; NULL never matches and an empty list matches nothing."""
    values = list(values)
    if not values:
        return F.lit(False)
    return F.coalesce(F.col(col).isin(values), F.lit(False))


def filter_orders(served_orders: DataFrame, flt: SalesFilter = DEFAULT_FILTER) -> DataFrame:
    """Served orders with start <= order_date <= end and status in the selected statuses."""
    cond = _in("status", flt.statuses)
    if flt.start is not None:
        cond = cond & (F.col("order_date") >= F.lit(flt.start))
    if flt.end is not None:
        cond = cond & (F.col("order_date") <= F.lit(flt.end))
    return served_orders.where(cond)


def selected_line_orders(selected_orders: DataFrame) -> DataFrame:
    """Distinct order ids of selected orders that are not cancelled: the key set for line panels."""
    return (
        selected_orders.where(F.col("status") != F.lit("Cancelled"))
        .select("order_id")
        .where(F.col("order_id").isNotNull())
        .distinct()
    )


def filter_items(served_items: DataFrame, selected_orders: DataFrame, flt: SalesFilter = DEFAULT_FILTER) -> DataFrame:
    """Lines of selected non-cancelled orders (semi join, each line once) in the chosen categories."""
    lines = served_items.join(selected_line_orders(selected_orders), "order_id", "left_semi")
    if flt.categories is None:
        return lines.where(F.col("category").isNotNull())
    return lines.where(_in("category", flt.categories))


def kpi_summary(selected_orders: DataFrame) -> DataFrame:
    """One row: revenue (0 when none), distinct orders, average order value and margin (0 on empty)."""
    totals = selected_orders.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("profit").alias("_profit"),
    )
    return totals.select(
        "revenue",
        "orders",
        ratio_or_zero("revenue", "orders").alias("aov"),
        ratio_or_zero("_profit", "revenue").alias("margin"),
    )


def monthly_revenue(selected_orders: DataFrame) -> DataFrame:
    """Revenue per year_month present, ascending."""
    return (
        selected_orders.groupBy("year_month")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
        .orderBy("year_month")
    )


def revenue_by_category(selected_items: DataFrame) -> DataFrame:
    """Line revenue per non-null category, largest first, ties by category."""
    return (
        selected_items.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("line_revenue").cast(REVENUE).alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), "category")
    )


def revenue_by_product(selected_items: DataFrame) -> DataFrame:
    """Line revenue per non-null product name; products sharing a name are merged."""
    return (
        selected_items.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.sum("line_revenue").cast(REVENUE).alias("revenue"))
    )


def top_products(selected_items: DataFrame, k: int = 10) -> DataFrame:
    """The k product names with the highest revenue (ties by name), ranked 1..k."""
    ordering = [F.desc_nulls_last("revenue"), F.asc("product_name")]
    top = revenue_by_product(selected_items).orderBy(*ordering).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*ordering)).alias("rank"), "product_name", "revenue")


def _with_share(grouped: DataFrame, value: str, share: str, by: list[str] | None = None) -> DataFrame:
    """Add value / total(value) as a double, the total taken over all rows (or per ``by`` group)."""
    if by:
        totals = grouped.groupBy(*by).agg(F.sum(value).alias("_total"))
        joined = grouped.join(totals, by)
    else:
        joined = grouped.withColumn("_total", grouped.agg(F.sum(value)).scalar())
    return joined.withColumn(share, ratio(value, "_total")).drop("_total")


def revenue_by_payment(selected_orders: DataFrame) -> DataFrame:
    """Revenue per non-null payment method with its share of all output revenue, ascending by method."""
    grouped = (
        selected_orders.where(F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    )
    return _with_share(grouped, "revenue", "share").orderBy("payment_method")


def revenue_by_state(selected_orders: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers per non-null customer state."""
    return (
        selected_orders.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.sum("revenue").cast(REVENUE).alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_key").alias("customers"),
        )
    )


def order_months(selected_orders: DataFrame) -> DataFrame:
    """Distinct (order_id, year_month) pairs of the selection, the month lookup for line panels."""
    return selected_orders.where(F.col("order_id").isNotNull()).select("order_id", "year_month").distinct()


def monthly_category_revenue(selected_items: DataFrame, selected_orders: DataFrame) -> DataFrame:
    """Line revenue per (year_month, category); a line counts once in each month its order id has."""
    lines = selected_items.where(F.col("category").isNotNull()).join(order_months(selected_orders), "order_id")
    return lines.groupBy("year_month", "category").agg(F.sum("line_revenue").cast(REVENUE).alias("revenue"))


def monthly_units_by_category(selected_items: DataFrame, selected_orders: DataFrame) -> DataFrame:
    """Units (as stored) and line count per (year_month, category)."""
    lines = selected_items.where(F.col("category").isNotNull()).join(order_months(selected_orders), "order_id")
    return lines.groupBy("year_month", "category").agg(
        F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("lines")
    )


def daily_revenue(served_orders: DataFrame, calendar: DataFrame, statuses=DEFAULT_STATUSES) -> DataFrame:
    """Every calendar day with distinct selected orders and their revenue (0 on days without)."""
    per_day = (
        served_orders.where(_in("status", statuses))
        .groupBy("date_key")
        .agg(F.count_distinct("order_id").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    return calendar.select("date_key").join(per_day, "date_key", "left").select(
        "date_key",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
    )


def status_mix_by_month(served_orders: DataFrame) -> DataFrame:
    """Distinct orders and revenue per (year_month, status as stored), with the month's order share."""
    by_status_and_month = [["year_month", "status"], ["year_month"]]
    grouped = served_orders.groupingSets(by_status_and_month, "year_month", "status").agg(
        F.grouping("status").alias("_whole_month"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    )
    month_orders = F.max(F.when(F.col("_whole_month") == 1, F.col("orders"))).over(Window.partitionBy("year_month"))
    return (
        grouped.withColumn("_month_orders", month_orders)
        .where("_whole_month = 0")
        .select("year_month", "status", "orders", "revenue", ratio("orders", "_month_orders").alias("share"))
    )


def return_rate_by_category(served_items: DataFrame, served_orders: DataFrame) -> DataFrame:
    """Delivered and returned line revenue per category and the returned share of their sum."""
    statuses = served_orders.where(F.col("order_id").isNotNull()).select("order_id", "status").distinct()
    lines = served_items.where(F.col("category").isNotNull()).join(statuses, "order_id")
    grouped = lines.groupBy("category").agg(
        F.coalesce(F.sum(F.when(F.col("status") == "Delivered", F.col("line_revenue"))), F.lit(0))
        .cast(REVENUE)
        .alias("delivered_revenue"),
        F.coalesce(F.sum(F.when(F.col("status") == "Returned", F.col("line_revenue"))), F.lit(0))
        .cast(REVENUE)
        .alias("returned_revenue"),
    )
    return grouped.withColumn(
        "return_rate", ratio("returned_revenue", F.col("delivered_revenue") + F.col("returned_revenue"))
    )


def customer_value_summary(selected_orders: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Per customer_key of the selection: customer_id, distinct orders, revenue, profit, first/last order."""
    per_key = selected_orders.groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("profit").cast(REVENUE).alias("profit"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    ids = customers_dim.select("customer_key", "customer_id")
    return per_key.join(ids, "customer_key").select(
        "customer_key", "customer_id", "orders", "revenue", "profit", "first_order", "last_order"
    )


def top_customers(value_summary: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the highest revenue (NULL last, ties by customer_id then key), ranked."""
    ordering = [F.desc_nulls_last("revenue"), F.asc_nulls_last("customer_id"), F.asc("customer_key")]
    top = value_summary.orderBy(*ordering).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).alias("rank"), "customer_key", "customer_id", "orders", "revenue"
    )


def product_profitability(costed_lines: DataFrame, selected_orders: DataFrame) -> DataFrame:
    """Units, revenue, cost, profit and margin per product_id over lines of the selected orders.

    ``costed_lines`` are the line fact's rows with the matched catalog row's product_id (see
    :func:`shoplytics.operators.warehouse.costed_lines`)."""
    wanted = selected_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    lines = costed_lines.where(F.col("product_id").isNotNull()).join(wanted, "order_id", "left_semi")
    grouped = lines.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum("line_revenue").cast(REVENUE).alias("revenue"),
        F.sum("line_cost").cast(COST).alias("cost"),
        F.sum(F.col("line_revenue") - F.col("line_cost")).cast(REVENUE).alias("profit"),
    )
    return grouped.withColumn("margin", ratio("profit", "revenue"))


def basket_size_distribution(order_fact: DataFrame) -> DataFrame:
    """Orders and revenue per item_count over non-cancelled order-fact rows."""
    kept = order_fact.where(F.col("status").isNotNull() & (F.col("status") != F.lit("Cancelled")))
    return kept.groupBy("item_count").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue")
    )


def new_vs_returning_customers(selected_orders: DataFrame) -> DataFrame:
    """Per month: customers whose first selected month it is, and those who first bought earlier."""
    active = selected_orders.select("customer_key", "year_month").distinct()
    first = active.groupBy("customer_key").agg(F.min("year_month").alias("_first"))
    tagged = active.join(first, "customer_key")
    return tagged.groupBy("year_month").agg(
        F.count_if(F.col("year_month") == F.col("_first")).alias("new_customers"),
        F.count_if(F.col("year_month") > F.col("_first")).alias("returning_customers"),
    )


def rolling_three_month_revenue(monthly: DataFrame) -> DataFrame:
    """Monthly revenue beside the sum over the month and the two calendar months before it.

    Each month's revenue is fanned out to itself and the next two calendar months, then summed
    per target month: an equi-join on the month label instead of an ordered window, so gaps
    between months add nothing and no single task sees every month.
    """
    month_start = F.to_date(F.concat(F.col("year_month"), F.lit("-01")))
    fanned = monthly.select(
        F.col("revenue").alias("_rev"),
        F.explode(
            F.array(*[year_month(F.add_months(month_start, i)) for i in range(3)])
        ).alias("year_month"),
    )
    window_sums = fanned.groupBy("year_month").agg(F.sum("_rev").alias("revenue_3m"))
    return monthly.join(window_sums, "year_month", "left").select(
        "year_month", "revenue", F.col("revenue_3m").cast(REVENUE).alias("revenue_3m")
    )


def payment_mix_by_month(selected_orders: DataFrame) -> DataFrame:
    """Revenue per (year_month, non-null payment method) with its share of the month's output revenue."""
    grouped = (
        selected_orders.where(F.col("payment_method").isNotNull())
        .groupBy("year_month", "payment_method")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    )
    return _with_share(grouped, "revenue", "share", by=["year_month"])


def price_deviation_lines(line_fact: DataFrame, products_dim: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Lines whose price deviates from the product's list price by more than ``threshold`` (relative)."""
    lists = products_dim.select("product_key", F.col("unit_price").alias("list_price"))
    joined = line_fact.select("order_id", "product_key", "unit_price").join(lists, "product_key")
    dev = (F.col("unit_price") - F.col("list_price")) / F.col("list_price")
    kept = joined.where(
        F.col("unit_price").isNotNull()
        & F.col("list_price").isNotNull()
        & (F.col("list_price") > 0)
        & (F.abs(dev) > F.lit(threshold))
    )
    return kept.select(
        "order_id",
        "product_key",
        "unit_price",
        "list_price",
        ratio(F.col("unit_price") - F.col("list_price"), "list_price").alias("deviation"),
    )


def discount_impact(line_fact: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Per discount value (NULL its own group): lines, gross and net revenue, and the amount given away."""
    kept = (
        order_fact.where(F.col("status").isNotNull() & (F.col("status") != F.lit("Cancelled")))
        .select("order_id")
        .distinct()
    )
    lines = line_fact.join(kept, "order_id", "left_semi")
    gross = (F.col("quantity") * F.col("unit_price")).cast(REVENUE)
    return lines.groupBy("discount").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(gross).cast(REVENUE).alias("gross"),
        F.sum("line_revenue").cast(REVENUE).alias("net"),
        F.sum(gross - F.col("line_revenue")).cast(REVENUE).alias("given_away"),
    )


def null_group_keys(selected_orders: DataFrame, served_items: DataFrame) -> DataFrame:
    """Rows the grouped panels leave out because their grouping value is NULL (default filters)."""
    lines = served_items.join(selected_line_orders(selected_orders), "order_id", "left_semi")
    zero = F.lit(0).cast(REVENUE)

    def tally(df: DataFrame, fields: list[str], measure: str) -> DataFrame:
        rows = [
            F.struct(
                F.lit(field).alias("field"),
                F.count_if(F.col(field).isNull()).alias("rows"),
                F.coalesce(F.sum(F.when(F.col(field).isNull(), F.col(measure))).cast(REVENUE), zero).alias("revenue"),
            )
            for field in fields
        ]
        return df.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))

    return tally(lines, ["category", "product_name"], "line_revenue").unionByName(
        tally(selected_orders, ["payment_method", "signup_date"], "revenue")
    )


def frequently_bought_together(selected_items: DataFrame) -> DataFrame:
    """Unordered pairs of distinct product names sharing a selected order, with the number of such orders.

    Each order is reduced to its sorted set of distinct names (a hot order collapses map-side to
    at most one entry per name), identical baskets are counted once, and only then are a
    basket's pairs (name_a < name_b) emitted, weighted by how many orders hold that basket.
    A basket is named by its digest and joined with itself, so Spark can spread the pairs of one
    large basket over many tasks.
    """
    baskets = (
        selected_items.where(F.col("order_id").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_name")).alias("basket"))
        .where(F.size("basket") >= 2)
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    names = baskets.select(F.sha2(F.to_json("basket"), 256).alias("_id"), "_orders", F.explode("basket").alias("name_a"))
    others = names.select("_id", F.col("name_a").alias("name_b"))
    return (
        names.join(others, "_id")
        .where("name_a < name_b")
        .groupBy("name_a", "name_b")
        .agg(F.sum("_orders").cast("long").alias("orders"))
    )


def state_monthly_kpis(served_orders: DataFrame) -> DataFrame:
    """The monthly KPI mart split by customer state, for regional dashboards.

    Per (year_month, non-null state) over served orders that are not cancelled (a NULL status
    is dropped, as in the mart): distinct orders and customer keys, revenue, profit and the
    average order value.  Summed over states, orders per month never exceed the mart's.
    """
    kept = served_orders.where(F.col("state").isNotNull() & (F.col("status") != F.lit("Cancelled")))
    grouped = kept.groupBy("year_month", "state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("profit").cast(REVENUE).alias("profit"),
    )
    return grouped.withColumn("aov", ratio("revenue", "orders"))


def category_margin_by_month(costed_lines: DataFrame, selected_orders: DataFrame) -> DataFrame:
    """Revenue, cost, profit and margin per (year_month, non-null category) over lines of the
    selected orders (by default delivered or returned); a line counts once in each month its
    order id has, as in the monthly category panel."""
    lines = costed_lines.where(F.col("category").isNotNull())
    dated = lines.join(order_months(selected_orders), "order_id")
    grouped = dated.groupBy("year_month", "category").agg(
        F.sum("line_revenue").cast(REVENUE).alias("revenue"),
        F.sum("line_cost").cast(COST).alias("cost"),
        F.sum(F.col("line_revenue") - F.col("line_cost")).cast(REVENUE).alias("profit"),
    )
    return grouped.withColumn("margin", ratio("profit", "revenue"))


def payment_method_return_rate(served_orders: DataFrame) -> DataFrame:
    """Per non-null payment method, over delivered and returned served orders: distinct orders
    and revenue of each status, and the returned share of orders and of revenue."""
    kept = served_orders.where(F.col("payment_method").isNotNull() & _in("status", DEFAULT_STATUSES))
    delivered = F.col("status") == F.lit("Delivered")
    returned = F.col("status") == F.lit("Returned")
    grouped = kept.groupBy("payment_method").agg(
        F.count_distinct(F.when(delivered, F.col("order_id"))).alias("delivered_orders"),
        F.count_distinct(F.when(returned, F.col("order_id"))).alias("returned_orders"),
        F.coalesce(F.sum(F.when(delivered, F.col("revenue"))), F.lit(0)).cast(REVENUE).alias("delivered_revenue"),
        F.coalesce(F.sum(F.when(returned, F.col("revenue"))), F.lit(0)).cast(REVENUE).alias("returned_revenue"),
    )
    return grouped.select(
        "*",
        ratio("returned_orders", F.col("delivered_orders") + F.col("returned_orders")).alias("order_return_rate"),
        ratio("returned_revenue", F.col("delivered_revenue") + F.col("returned_revenue")).alias(
            "revenue_return_rate"
        ),
    )


def snapshot_rows(panels: dict[str, DataFrame]) -> DataFrame:
    """All panels of one refresh as one frame: panel name and each result row as JSON text, nulls included."""
    out = None
    for name, df in panels.items():
        part = df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out
