"""The star schema: keyed dimensions, a dense calendar, the line fact, the order fact and the
monthly KPI mart, plus the two serving frames the dashboard reads.

Plan notes (what keeps this cheap at scale):

* Lines are aggregated per order_id *before* they meet the order headers, and order headers are
  collapsed to their distinct versions with a copy count, so both sides of the order-fact join
  are at most one row per order version and customer row (for lines, map-side combine absorbs hot keys).
* Where a task joins, groups and counts orders, they are exchanged with ``by_order``, lines before they are
  grouped, so that its memory follows the number of shuffle partitions, not the size of an input split.
* The calendar is never joined to the facts: every non-null fact date lies between the first
  and last raw order date by construction, so "joined to the calendar" is exactly "date is not
  NULL", and the month label is computed from the date.
* Customer attributes needed by the serving frame travel with the order fact, so the serving
  frame needs no second join with the customer dimension.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.columns import COST, REVENUE, line_cost, line_revenue, ratio, year_month
from shoplytics.operators.keys import with_dense_key
from shoplytics.schemas import RawTables, Warehouse

FACT_ORDER_COLUMNS = [
    "order_id",
    "customer_key",
    "date_key",
    "status",
    "payment_method",
    "item_count",
    "revenue",
    "cost",
    "profit",
]
ORDERS_ENRICHED_COLUMNS = FACT_ORDER_COLUMNS + ["order_date", "year_month", "signup_date", "state"]
ITEMS_ENRICHED_COLUMNS = ["order_id", "quantity", "line_revenue", "product_name", "category"]


def dim_customers(customers: DataFrame) -> DataFrame:
    """Every raw customer row with customer_key 1..N in customer_id order (code point, NULLs last)."""
    return with_dense_key(customers, "customer_id", "customer_key")


def counted_customers(customers: DataFrame) -> DataFrame:
    """Every raw customer row with a customer_key that only tells rows apart, for counting them."""
    return customers.withColumn("customer_key", F.monotonically_increasing_id())


def dim_products(products: DataFrame) -> DataFrame:
    """Every raw catalog row with product_key 1..N in product_id order (code point, NULLs last)."""
    return with_dense_key(products, "product_id", "product_key")


def dim_dates(orders: DataFrame) -> DataFrame:
    """One row per day from the first to the last non-null raw order date, inclusive."""
    bounds = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date_key"))
    return days.select(
        F.col("date_key").cast("timestamp_ntz").alias("full_date"),
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.quarter("date_key").alias("quarter"),
        F.weekday("date_key").alias("day_of_week"),
        year_month("date_key").alias("year_month"),
    )


def fact_order_items(items: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Each order line matched to every catalog row with its product_id, with exact line measures."""
    catalog = products_dim.select("product_id", "product_key", F.col("unit_cost"))
    matched = items.join(catalog, "product_id")
    return matched.select(
        "order_id",
        "product_key",
        "quantity",
        "unit_price",
        "discount",
        line_revenue().alias("line_revenue"),
        line_cost().alias("line_cost"),
    )


def priced_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """The line fact's rows and measures without the product key: each line matched to every
    catalog row with its product_id.  Order-level facts need only the match and the cost, so
    they read the raw catalog directly and do not wait for the product keys."""
    catalog = products.select("product_id", "unit_cost")
    return items.join(catalog, "product_id").select(
        "order_id", line_revenue().alias("line_revenue"), line_cost().alias("line_cost")
    )


def costed_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """The line fact's rows with the matched catalog row's product_id and category instead of
    the product key.  Joining the line fact to the product dimension by key returns the same
    catalog row, so product and category rollups read this and skip the keyed dimension."""
    catalog = products.select("product_id", "category", "unit_cost")
    return items.join(catalog, "product_id").select(
        "order_id",
        "product_id",
        "category",
        "quantity",
        "unit_price",
        "discount",
        line_revenue().alias("line_revenue"),
        line_cost().alias("line_cost"),
    )


def order_lines_summary(line_fact: DataFrame) -> DataFrame:
    """Per order_id: matched line count and summed revenue, cost and line profit."""
    return line_fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_revenue").alias("line_revenue"),
        F.sum("line_cost").alias("line_cost"),
        F.sum(F.col("line_revenue") - F.col("line_cost")).alias("line_profit"),
    )


def by_order(df: DataFrame) -> DataFrame:
    """``df`` exchanged by order_id into the session's number of shuffle partitions.

    Without a number, Spark merges partitions up to a compressed size, which for rows as short as these is
    more than a task can sort and group in memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "order_id")


def order_sales(orders: DataFrame, customers: DataFrame, line_fact: DataFrame) -> DataFrame:
    """One row per copy of an order and customer row, with the order's revenue and profit.

    The order fact merges equal copies and multiplies their measures, so totals and distinct counts over
    these rows are the same; they need no grouping, and columns that are not read stay out of the exchanges.
    ``customers`` has a customer_key.
    """
    matched = orders.join(customers.select("customer_id", "customer_key"), "customer_id")
    return by_order(matched).join(order_lines_summary(by_order(line_fact)), "order_id").select(
        "order_id",
        "customer_key",
        F.col("order_date").alias("date_key"),
        "status",
        F.col("line_revenue").cast(REVENUE).alias("revenue"),
        F.col("line_profit").cast(REVENUE).alias("profit"),
    )


def order_fact_with_customer(orders: DataFrame, customers_dim: DataFrame, line_fact: DataFrame) -> DataFrame:
    """The order fact plus the matched customer's signup_date and state.

    Equivalent to joining every order row with every customer row and every line of the same
    order and grouping by (order_id, customer_key, order_date, status, payment_method): each
    distinct order version is counted once with its number of copies, and the per-order line
    totals are multiplied by that count.
    """
    return _order_rows(orders, customers_dim, line_fact, ["customer_key"])


def order_fact_without_key(orders: DataFrame, customers: DataFrame, line_fact: DataFrame) -> DataFrame:
    """:func:`order_fact_with_customer` without customer_key, joined to the raw customer rows.

    The customer dimension holds every raw customer row unchanged, so this has exactly the same
    rows and measures; order-level panels that never look at the key read it and skip sorting
    and checkpointing the dimension."""
    return _order_rows(orders, customers, line_fact, [])


def _order_rows(
    orders: DataFrame, customers: DataFrame, line_fact: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    # Customers come first, so that the rows exchanged for them carry no measures yet.  The exchange by order
    # then serves both the count of copies and the join with the lines.
    row = key or ["_customer_row"]  # equal customer rows stay apart
    known = customers if key else customers.withColumn("_customer_row", F.monotonically_increasing_id())
    matched = orders.join(known.select("customer_id", *row, "signup_date", "state"), "customer_id", how)
    unmatched = ["customer_id"] if how == "left" else []  # otherwise the customer row tells it
    version = ["order_id", *unmatched, "order_date", "status", "payment_method", *row, "signup_date", "state"]
    versions = matched.repartition("order_id").groupBy(*version).agg(F.count(F.lit(1)).alias("copies"))
    joined = versions.join(order_lines_summary(line_fact), "order_id", how)
    return joined.select(*_fact_columns(key), "signup_date", "state")


def _fact_columns(key: list[str]) -> list:
    """The order fact's columns, from order versions with their number of copies and the totals of their lines."""
    copies = F.col("copies")
    return [
        "order_id",
        *key,
        F.col("order_date").alias("date_key"),
        "status",
        "payment_method",
        (F.col("lines") * copies).cast("long").alias("item_count"),
        (F.col("line_revenue") * copies).cast(REVENUE).alias("revenue"),
        (F.col("line_cost") * copies).cast(COST).alias("cost"),
        (F.col("line_profit") * copies).cast(REVENUE).alias("profit"),
    ]


def fact_orders(orders: DataFrame, customers_dim: DataFrame, line_fact: DataFrame) -> DataFrame:
    """Per order version and customer key: line count, revenue, cost and profit.

    The rows of :func:`order_fact_with_customer`; what the key tells of the customer is not exchanged.
    """
    matched = orders.join(customers_dim.select("customer_id", "customer_key"), "customer_id")
    version = ["order_id", "order_date", "status", "payment_method", "customer_key"]
    versions = by_order(matched.select(*version)).groupBy(*version).agg(F.count(F.lit(1)).alias("copies"))
    joined = versions.join(order_lines_summary(by_order(line_fact)), "order_id")
    return joined.select(*_fact_columns(["customer_key"]))


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Per month, without cancelled orders (a NULL status is dropped too): distinct orders and
    customers, revenue, profit and average order value."""
    kept = fact.where(F.col("date_key").isNotNull() & (F.col("status") != F.lit("Cancelled")))
    monthly = kept.groupBy(year_month("date_key").alias("year_month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("profit").cast(REVENUE).alias("profit"),
    )
    return monthly.withColumn("aov", ratio("revenue", "orders")).orderBy("year_month")


def orders_enriched_from_fact(wide_fact: DataFrame) -> DataFrame:
    """Serving frame from :func:`order_fact_with_customer` (or its key-free form): dated orders
    with month, signup and state."""
    return wide_fact.where(F.col("date_key").isNotNull()).select(
        *[c for c in FACT_ORDER_COLUMNS if c in wide_fact.columns],
        F.col("date_key").alias("order_date"),
        year_month("date_key").alias("year_month"),
        "signup_date",
        "state",
    )


def orders_enriched(warehouse: Warehouse) -> DataFrame:
    """Serving frame over a written warehouse: star join of the order fact, calendar and customers."""
    dates = warehouse.dim_dates.select("date_key", "year_month")
    customers = warehouse.dim_customers.select("customer_key", "signup_date", "state")
    return (
        warehouse.fact_orders.join(dates, "date_key")
        .join(customers, "customer_key")
        .select(*FACT_ORDER_COLUMNS, F.col("date_key").alias("order_date"), "year_month", "signup_date", "state")
    )


def served_order_headers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """order_id, order_date, year_month, status and payment_method of each dated order version
    that has a matching customer row, without building the customer keys.

    The served orders are these versions restricted to orders with at least one matched line.
    A line panel starts from a matched line of the order, so for choosing which lines belong to
    a selection these headers select exactly the same order ids as the keyed serving frame.
    """
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    return (
        orders.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
        .join(known, "customer_id", "left_semi")
        .select("order_id", "order_date", year_month("order_date").alias("year_month"), "status", "payment_method")
    )


def items_enriched_from_raw(items: DataFrame, products: DataFrame) -> DataFrame:
    """Serving line frame in one join: each matched line with its revenue, product name and category.

    The product dimension holds every raw catalog row unchanged, so the raw catalog gives the
    same matches and attributes without waiting for the product keys."""
    catalog = products.select("product_id", "product_name", "category")
    return items.join(catalog, "product_id").select(
        "order_id", "quantity", line_revenue().alias("line_revenue"), "product_name", "category"
    )


def items_enriched(warehouse: Warehouse) -> DataFrame:
    """Serving line frame over a written warehouse: line fact joined to the product dimension."""
    catalog = warehouse.dim_products.select("product_key", "product_name", "category")
    return warehouse.fact_order_items.join(catalog, "product_key").select(*ITEMS_ENRICHED_COLUMNS)


def order_date_bounds(orders: DataFrame, served_orders: DataFrame) -> DataFrame:
    """First and last raw order date (calendar bounds) and served order date (dashboard default range)."""
    served = served_orders.agg(
        F.struct(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    ).scalar()
    return orders.agg(F.min("order_date").alias("raw_first"), F.max("order_date").alias("raw_last")).select(
        "raw_first",
        "raw_last",
        served.getField("first").alias("served_first"),
        served.getField("last").alias("served_last"),
    )


def distinct_categories(served_items: DataFrame) -> DataFrame:
    """Non-null categories with at least one line, exact strings, ascending."""
    return served_items.select("category").where(F.col("category").isNotNull()).distinct().orderBy("category")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count for each given table, as one union of single-row aggregates."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_audit(warehouse: Warehouse) -> DataFrame:
    """Post-load invariants: orders without revenue, non-cancelled revenue, line facts with unknown product keys."""
    orders = warehouse.fact_orders.agg(
        F.count_if(F.col("revenue").isNull()).alias("null_revenue_orders"),
        F.sum(F.when(F.col("status") != F.lit("Cancelled"), F.col("revenue"))).cast(REVENUE).alias("non_cancelled_revenue"),
    )
    orphans = (
        warehouse.fact_order_items.select("product_key")
        .join(warehouse.dim_products.select("product_key"), "product_key", "left_anti")
        .agg(F.count(F.lit(1)))
    )
    return orders.withColumn("orphan_product_lines", orphans.scalar())


class Star:
    """The star schema of one set of raw tables, built lazily table by table.

    Dimensions are materialised (checkpointed) once when first used, so every table derived
    from them sees the same surrogate keys.
    """

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim_customers(self.raw.customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products(self.raw.products)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return dim_dates(self.raw.orders)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return fact_order_items(self.raw.items, self.dim_products)

    @cached_property
    def order_fact_wide(self) -> DataFrame:
        lines = priced_lines(self.raw.items, self.raw.products)
        return order_fact_with_customer(self.raw.orders, self.dim_customers, lines)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return fact_orders(self.raw.orders, self.dim_customers, priced_lines(self.raw.items, self.raw.products))

    @cached_property
    def orders_enriched(self) -> DataFrame:
        return orders_enriched_from_fact(self.order_fact_wide)

    @cached_property
    def items_enriched(self) -> DataFrame:
        return items_enriched_from_raw(self.raw.items, self.raw.products)

    @cached_property
    def order_fact_unkeyed(self) -> DataFrame:
        lines = priced_lines(self.raw.items, self.raw.products)
        return order_fact_without_key(self.raw.orders, self.raw.customers, lines)

    @cached_property
    def all_orders(self) -> DataFrame:
        """Every order version with what is known of it: measures and customer columns are NULL
        where it has no lines or no known customer."""
        lines = priced_lines(self.raw.items, self.raw.products)
        found = _order_rows(self.raw.orders, self.raw.customers, lines, [], how="left")
        return found.withColumnRenamed("date_key", "order_date")

    @cached_property
    def order_fact_counting(self) -> DataFrame:
        """The order fact for counting customers: customer_key is any number unique to the customer
        row, so counts of distinct keys are those of the dimension, without sorting and storing it."""
        lines = priced_lines(self.raw.items, self.raw.products)
        return order_fact_with_customer(self.raw.orders, counted_customers(self.raw.customers), lines)

    @cached_property
    def orders_enriched_unkeyed(self) -> DataFrame:
        """The serving order frame without customer_key, for panels that never use the key."""
        return orders_enriched_from_fact(self.order_fact_unkeyed)

    @cached_property
    def orders_enriched_counting(self) -> DataFrame:
        """The serving order frame for panels that count customers; see :attr:`order_fact_counting`."""
        return orders_enriched_from_fact(self.order_fact_counting)

    @cached_property
    def costed_lines(self) -> DataFrame:
        return costed_lines(self.raw.items, self.raw.products)

    @cached_property
    def served_order_headers(self) -> DataFrame:
        return served_order_headers(self.raw.orders, self.raw.customers)

    def monthly_kpis(self) -> DataFrame:
        lines = priced_lines(self.raw.items, self.raw.products)
        return monthly_kpis(order_sales(self.raw.orders, counted_customers(self.raw.customers), lines))

    def warehouse(self) -> Warehouse:
        return Warehouse(
            dim_customers=self.dim_customers,
            dim_products=self.dim_products,
            dim_dates=self.dim_dates,
            fact_order_items=self.fact_order_items,
            fact_orders=self.fact_orders,
        )


class ServedStar:
    """A written warehouse with the frames that dashboards read, under the names of :class:`Star`."""

    def __init__(self, warehouse: Warehouse):
        self.dim_customers = warehouse.dim_customers
        self.dim_products = warehouse.dim_products
        self.dim_dates = warehouse.dim_dates
        self.fact_order_items = warehouse.fact_order_items
        self.orders_enriched = orders_enriched(warehouse)
        self.orders_enriched_unkeyed = self.orders_enriched_counting = self.served_order_headers = self.orders_enriched
        self.items_enriched = items_enriched(warehouse)
        catalog = warehouse.dim_products.select("product_key", "product_id", "category")
        self.costed_lines = warehouse.fact_order_items.join(catalog, "product_key")
