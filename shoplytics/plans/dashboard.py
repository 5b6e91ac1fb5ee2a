"""Dashboard jobs: each takes a SparkSession and the folder holding the raw Parquet extracts,
plus optional filter parameters, and returns one lazy DataFrame.

These jobs build the serving frames from the raw extracts at each call.  To serve many panels,
write the warehouse once and take them from :func:`warehouse_dashboard`.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import analytics as an
from shoplytics.operators import cohorts as co
from shoplytics.operators import loyalty
from shoplytics.operators.analytics import DEFAULT_STATUSES, SalesFilter
from shoplytics.operators.load import open_or_build
from shoplytics.operators.warehouse import ServedStar, Star
from shoplytics.session import kept
from shoplytics.sources.raw import read_raw


class Dashboard:
    """Every panel of the dashboard for one filter choice over one star schema."""

    def __init__(self, star: Star | ServedStar, flt: SalesFilter = an.DEFAULT_FILTER):
        self.star = star
        self.filter = flt

    @cached_property
    def orders(self) -> DataFrame:
        return an.filter_orders(self.star.orders_enriched, self.filter)

    @cached_property
    def sales(self) -> DataFrame:
        """The selected orders without customer_key: same rows as :attr:`orders`, for order-level
        panels served on their own.  The snapshot uses :attr:`orders` for every panel, since its
        cohort panel needs the keys anyway and one order frame then serves all of them."""
        return an.filter_orders(self.star.orders_enriched_unkeyed, self.filter)

    @cached_property
    def buyers(self) -> DataFrame:
        """The selected orders for panels that count customers: customer_key tells customers apart but
        is not the dimension's number, so nothing sorts or stores the customers."""
        return an.filter_orders(self.star.orders_enriched_counting, self.filter)

    @cached_property
    def headers(self) -> DataFrame:
        """The selection as order headers without customer keys: enough to pick lines and months."""
        return an.filter_orders(self.star.served_order_headers, self.filter)

    @cached_property
    def items(self) -> DataFrame:
        return an.filter_items(self.star.items_enriched, self.headers, self.filter)

    @cached_property
    def assignments(self) -> DataFrame:
        return co.cohort_assignments(self.orders)

    @cached_property
    def activity(self) -> DataFrame:
        return co.cohort_activity(co.cohort_assignments(self.buyers))

    @cached_property
    def retention(self) -> DataFrame:
        return co.cohort_retention(co.cohort_matrix(self.activity))

    def keep_selection(self) -> None:
        """Compute the selected orders and lines once, for all panels read from now on.

        The orders' customer_key then only tells customers apart; see :attr:`buyers`.
        """
        self.keep_orders()
        self.items = kept(self.items, "lines")

    def keep_orders(self) -> None:
        """Compute the selected orders once."""
        self.orders = self.buyers = kept(self.buyers, "orders")

    def panels(self, top_k: int = 10, cohorts: int = 12) -> dict[str, DataFrame]:
        """The six panels the dashboard renders for this filter choice."""
        return {
            "kpi_summary": an.kpi_summary(self.orders),
            "monthly_revenue": an.monthly_revenue(self.orders),
            "revenue_by_category": an.revenue_by_category(self.items),
            "top_products": an.top_products(self.items, top_k),
            "revenue_by_payment": an.revenue_by_payment(self.orders),
            "latest_cohort_retention": co.latest_cohort_retention(self.retention, cohorts),
        }


def _filter(start=None, end=None, statuses=DEFAULT_STATUSES, categories=None) -> SalesFilter:
    return SalesFilter(
        start=start,
        end=end,
        statuses=tuple(statuses),
        categories=None if categories is None else tuple(categories),
    )


def dashboard(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    statuses=DEFAULT_STATUSES,
    categories=None,
) -> Dashboard:
    """The dashboard over the raw extracts in ``tables_dir`` for one filter choice."""
    return Dashboard(Star(read_raw(spark, tables_dir)), _filter(start, end, statuses, categories))


def warehouse_dashboard(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    statuses=DEFAULT_STATUSES,
    categories=None,
) -> Dashboard:
    """The dashboard over the warehouse in ``warehouse_dir``, which is built first if it is missing
    or unfinished.  Its panels are those over the raw extracts the warehouse was built from."""
    warehouse = open_or_build(read_raw(spark, tables_dir), warehouse_dir)
    return Dashboard(ServedStar(warehouse), _filter(start, end, statuses, categories))


def filter_orders(spark, tables_dir, **params) -> DataFrame:
    return dashboard(spark, tables_dir, **params).orders


def filter_items(spark, tables_dir, **params) -> DataFrame:
    return dashboard(spark, tables_dir, **params).items


def kpi_summary(spark, tables_dir, **params) -> DataFrame:
    return an.kpi_summary(dashboard(spark, tables_dir, **params).sales)


def monthly_revenue(spark, tables_dir, **params) -> DataFrame:
    return an.monthly_revenue(dashboard(spark, tables_dir, **params).sales)


def revenue_by_category(spark, tables_dir, **params) -> DataFrame:
    return an.revenue_by_category(dashboard(spark, tables_dir, **params).items)


def revenue_by_product(spark, tables_dir, **params) -> DataFrame:
    return an.revenue_by_product(dashboard(spark, tables_dir, **params).items)


def top_products(spark, tables_dir, k: int = 10, **params) -> DataFrame:
    return an.top_products(dashboard(spark, tables_dir, **params).items, k)


def revenue_by_payment(spark, tables_dir, **params) -> DataFrame:
    return an.revenue_by_payment(dashboard(spark, tables_dir, **params).sales)


def revenue_by_state(spark, tables_dir, **params) -> DataFrame:
    return an.revenue_by_state(dashboard(spark, tables_dir, **params).buyers)


def monthly_category_revenue(spark, tables_dir, **params) -> DataFrame:
    d = dashboard(spark, tables_dir, **params)
    return an.monthly_category_revenue(d.items, d.headers)


def monthly_units_by_category(spark, tables_dir, **params) -> DataFrame:
    d = dashboard(spark, tables_dir, **params)
    return an.monthly_units_by_category(d.items, d.headers)


def daily_revenue(spark, tables_dir, statuses=DEFAULT_STATUSES) -> DataFrame:
    star = Star(read_raw(spark, tables_dir))
    return an.daily_revenue(star.orders_enriched_unkeyed, star.dim_dates, statuses)


def status_mix_by_month(spark, tables_dir) -> DataFrame:
    return an.status_mix_by_month(Star(read_raw(spark, tables_dir)).orders_enriched_unkeyed)


def return_rate_by_category(spark, tables_dir) -> DataFrame:
    star = Star(read_raw(spark, tables_dir))
    return an.return_rate_by_category(star.items_enriched, star.served_order_headers)


def customer_value_summary(spark, tables_dir, **params) -> DataFrame:
    d = dashboard(spark, tables_dir, **params)
    return an.customer_value_summary(d.orders, d.star.dim_customers)


def top_customers(spark, tables_dir, k: int = 100, **params) -> DataFrame:
    d = dashboard(spark, tables_dir, **params)
    return an.top_customers(an.customer_value_summary(d.orders, d.star.dim_customers), k)


def product_profitability(spark, tables_dir, **params) -> DataFrame:
    d = dashboard(spark, tables_dir, **params)
    return an.product_profitability(d.star.costed_lines, d.headers)


def basket_size_distribution(spark, tables_dir) -> DataFrame:
    return an.basket_size_distribution(Star(read_raw(spark, tables_dir)).order_fact_unkeyed)


def new_vs_returning_customers(spark, tables_dir, **params) -> DataFrame:
    return an.new_vs_returning_customers(dashboard(spark, tables_dir, **params).buyers)


def rolling_three_month_revenue(spark, tables_dir, **params) -> DataFrame:
    return an.rolling_three_month_revenue(an.monthly_revenue(dashboard(spark, tables_dir, **params).sales))


def payment_mix_by_month(spark, tables_dir, **params) -> DataFrame:
    return an.payment_mix_by_month(dashboard(spark, tables_dir, **params).sales)


def price_deviation_lines(spark, tables_dir, threshold: float = 0.10) -> DataFrame:
    star = Star(read_raw(spark, tables_dir))
    return an.price_deviation_lines(star.fact_order_items, star.dim_products, threshold)


def discount_impact(spark, tables_dir) -> DataFrame:
    star = Star(read_raw(spark, tables_dir))
    return an.discount_impact(star.costed_lines, star.order_fact_unkeyed)


def null_group_keys(spark, tables_dir) -> DataFrame:
    d = dashboard(spark, tables_dir)
    return an.null_group_keys(d.sales, d.star.items_enriched)


def frequently_bought_together(spark, tables_dir, **params) -> DataFrame:
    return an.frequently_bought_together(dashboard(spark, tables_dir, **params).items)


def cohort_assignments(spark, tables_dir, **params) -> DataFrame:
    return dashboard(spark, tables_dir, **params).assignments


def cohort_activity(spark, tables_dir, **params) -> DataFrame:
    return dashboard(spark, tables_dir, **params).activity


def cohort_matrix(spark, tables_dir, **params) -> DataFrame:
    return co.cohort_matrix(dashboard(spark, tables_dir, **params).activity)


def cohort_retention(spark, tables_dir, **params) -> DataFrame:
    return dashboard(spark, tables_dir, **params).retention


def latest_cohort_retention(spark, tables_dir, n: int = 12, **params) -> DataFrame:
    return co.latest_cohort_retention(dashboard(spark, tables_dir, **params).retention, n)


def cohort_retention_wide(spark, tables_dir, **params) -> DataFrame:
    return co.cohort_retention_wide(dashboard(spark, tables_dir, **params).retention)


def repeat_purchase_rate(spark, tables_dir, **params) -> DataFrame:
    return co.repeat_purchase_rate(co.cohort_assignments(dashboard(spark, tables_dir, **params).buyers))


def signup_cohort_sizes(spark, tables_dir, **params) -> DataFrame:
    d = dashboard(spark, tables_dir, **params)
    return co.signup_cohort_sizes(d.star.raw.customers, d.activity)


def dashboard_snapshot(spark, tables_dir, **params) -> DataFrame:
    """Every panel for one filter choice, as one long frame: panel, and the row as JSON."""
    board = dashboard(spark, tables_dir, **params)
    board.keep_selection()
    return an.snapshot_rows(board.panels())


def state_monthly_kpis(spark, tables_dir) -> DataFrame:
    return an.state_monthly_kpis(Star(read_raw(spark, tables_dir)).orders_enriched_counting)


def category_margin_by_month(spark, tables_dir, **params) -> DataFrame:
    d = dashboard(spark, tables_dir, **params)
    return an.category_margin_by_month(d.star.costed_lines, d.headers)


def payment_method_return_rate(spark, tables_dir) -> DataFrame:
    return an.payment_method_return_rate(Star(read_raw(spark, tables_dir)).orders_enriched_unkeyed)


def cohort_revenue_retention(spark, tables_dir, **params) -> DataFrame:
    return co.cohort_revenue_retention(dashboard(spark, tables_dir, **params).sales)


def customer_first_order_lag(spark, tables_dir, **params) -> DataFrame:
    return co.customer_first_order_lag(dashboard(spark, tables_dir, **params).buyers)


def repurchase_curve(spark, tables_dir, **params) -> DataFrame:
    return loyalty.repurchase_curve(dashboard(spark, tables_dir, **params).buyers)


def monthly_revenue_bridge(spark, tables_dir, **params) -> DataFrame:
    return loyalty.monthly_revenue_bridge(dashboard(spark, tables_dir, **params).buyers)
