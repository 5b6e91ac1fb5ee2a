"""What jobs over large tables exchange and write besides their results."""

from __future__ import annotations

import datetime as dt
import glob
import re
from shoplytics.operators.roundtrip import csv_roundtrip
from shoplytics.operators.report_pack import monthly_report_pack
from shoplytics.operators.warehouse import (
    Star,
    counted_customers,
    fact_orders,
    monthly_kpis,
    order_fact_with_customer,
    order_fact_without_key,
    order_sales,
    priced_lines,
)
from shoplytics.plans import dashboard
from shoplytics.schemas import CUSTOMERS, ORDERS
from shoplytics.sources.raw import read_raw, read_raw_csv, write_raw_csv

DAY = dt.date(2025, 1, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(spark):
    """Made-up rows: an order sent twice, and a customer whose row is repeated."""
    customer = ("c1", "Ann", "a@b.c", "Ulm", "BW", DAY)
    customers = spark.createDataFrame([customer, customer, ("c2", *customer[1:])], CUSTOMERS)
    orders = spark.createDataFrame([("o1", "c2", DAY, "Delivered", "Card")] * 2 + [("o2", "c1", DAY, "Delivered", "Card")], ORDERS)
    lines = spark.createDataFrame([("o1", 3, 1), ("o1", 4, 1), ("o2", 5, 2)], "order_id string, revenue int, cost int")
    return orders, customers, lines.selectExpr("order_id", "cast(revenue as decimal(38,6)) line_revenue", "cast(cost as decimal(38,2)) line_cost")


def test_order_fact_exchanges_orders_once_per_join(spark):
    orders, customers, lines = _tables(spark)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keyed = customers.selectExpr("*", "monotonically_increasing_id() customer_key")
        fact = order_fact_with_customer(orders, keyed, lines)
        # Orders by customer and by order, customers, and lines.
        assert _plan(fact).count("Exchange hashpartitioning") == 4
        for found in (fact, order_fact_without_key(orders, customers, lines)):
            rows = sorted((r.order_id, r.item_count, int(r.revenue), int(r.profit)) for r in found.collect())
            assert rows == [("o1", 4, 14, 10), ("o2", 1, 5, 3), ("o2", 1, 5, 3)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_kept_selection_is_read_from_tables(spark, small_dir):
    board = dashboard.dashboard(spark, small_dir)
    board.keep_selection()
    assert "FileScan parquet" in _plan(board.orders) and "FileScan parquet" in _plan(board.items)


def test_extracts_are_compressed_and_complete(spark, small_dir, tmp_path):
    raw = read_raw(spark, small_dir)
    write_raw_csv(raw, str(tmp_path))
    files = glob.glob(str(tmp_path / "*" / "part-*"))
    assert files and all(f.endswith(".csv.gz") for f in files)
    assert read_raw_csv(spark, str(tmp_path)).orders.count() == raw.orders.count()


def _groups_before_first_exchange(df) -> bool:
    """Whether a task that reads a table already groups its rows."""
    above_scan = [step.rpartition("Exchange")[2] for step in _plan(df).split("FileScan")[:-1]]
    return any("Aggregate" in step for step in above_scan)


def test_order_facts_exchange_lines_before_grouping_them(spark, small_dir):
    raw = read_raw(spark, small_dir)
    fact = fact_orders(raw.orders, counted_customers(raw.customers), priced_lines(raw.items, raw.products))
    assert not _groups_before_first_exchange(fact)
    assert not _groups_before_first_exchange(Star(raw).monthly_kpis())


def test_monthly_mart_reads_only_what_it_counts(spark, small_dir):
    plan = _plan(Star(read_raw(spark, small_dir)).monthly_kpis())
    assert "order_date" in plan and "payment_method" not in plan and "signup_date" not in plan


def test_sales_add_up_like_the_order_fact(spark):
    orders, customers, lines = _tables(spark)
    counted = counted_customers(customers)
    found = monthly_kpis(order_sales(orders, counted, lines)).collect()
    assert found == monthly_kpis(order_fact_with_customer(orders, counted, lines)).collect()
    assert [(r.orders, r.customers, int(r.revenue), int(r.profit)) for r in found] == [(2, 3, 24, 16)]


def test_csv_roundtrip_exchanges_rows_before_grouping_them(spark, small_dir, tmp_path):
    assert not _groups_before_first_exchange(csv_roundtrip(read_raw(spark, small_dir), str(tmp_path)))
