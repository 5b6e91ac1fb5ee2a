"""Golden values on the hand-checked example shop, and every check broken on purpose."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from shop_example import  shop

from shoplytics.operators import analytics as an
from shoplytics.operators import cohorts as co
from shoplytics.operators.warehouse import Star
from shoplytics.plans.dashboard import Dashboard
from shoplytics.sources.raw import read_raw
from shoplytics.streaming.upsert import OrderUpsert


@pytest.fixture(scope="module")
def board(spark):
    return Dashboard(Star(shop(spark)))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_fact_orders(board):
    got = {r.order_id: r for r in board.star.fact_orders.collect()}
    assert set(got) == {"O000001", "O000002", "O000003", "O000004", "O000005"}
    assert (got["O000001"].customer_key, got["O000001"].item_count) == (1, 2)
    assert (got["O000001"].revenue, got["O000001"].cost, got["O000001"].profit) == (D("200"), D("132"), D("68"))
    assert (got["O000002"].revenue, got["O000002"].profit) == (D("72"), D("18"))
    assert (got["O000003"].item_count, got["O000003"].revenue) == (2, D("40"))
    assert (got["O000004"].revenue, got["O000004"].profit) == (D("83.3"), D("23.3"))
    assert got["O000005"].status == "Cancelled"


def test_calendar(board):
    dates = board.star.dim_dates.orderBy("date_key").collect()
    assert len(dates) == 75
    assert (dates[0].date_key, dates[0].day_of_week) == (dt.date(2024, 7, 20), 5)
    assert (dates[-1].date_key, dates[-1].day_of_week) == (dt.date(2024, 10, 2), 2)


def test_monthly_kpis(board):
    got = {r.year_month: r for r in board.star.monthly_kpis().collect()}
    assert set(got) == {"2024-07", "2024-08"}
    assert (got["2024-07"].orders, got["2024-07"].customers, got["2024-07"].revenue) == (1, 1, D("200"))
    assert (got["2024-08"].orders, got["2024-08"].revenue, got["2024-08"].profit) == (3, D("195.3"), D("57.3"))
    assert got["2024-08"].aov == pytest.approx(65.1)


def test_panels(board):
    kpi = board.panels()["kpi_summary"].collect()[0]
    assert (kpi.revenue, kpi.orders) == (D("395.3"), 4)
    assert kpi.aov == pytest.approx(98.825)
    assert kpi.margin == pytest.approx(125.3 / 395.3)
    assert rows(an.revenue_by_category(board.items)) == [("Electronics", D("263.3")), ("Books", D("132"))]
    assert rows(an.top_products(board.items)) == [(1, "Desk Lamp", D("263.3")), (2, "Field Guide", D("132"))]
    pay = {r.payment_method: r.revenue for r in an.revenue_by_payment(board.orders).collect()}
    assert pay == {"Credit Card": D("240"), "Debit Card": D("83.3"), "UPI": D("72")}
    assert rows(board.star.items_enriched.select("category").distinct().orderBy("category")) == [("Books",), ("Electronics",)]


def test_cohorts(board):
    got = {(r.cohort, r.periods_since): (r.customers, r.retention_pct) for r in board.retention.collect()}
    july, sept = dt.date(2024, 7, 1), dt.date(2024, 9, 1)
    assert [got[(july, p)] for p in (-1, 0, 1)] == [(0, 0.0), (1, 100.0), (2, 200.0)]
    assert [got[(sept, p)] for p in (-1, 0, 1)] == [(1, None), (0, None), (0, None)]


def test_heatmap_has_a_column_per_period(board):
    heatmap = co.cohort_retention_wide(board.retention)
    assert heatmap.columns == ["cohort", "-1", "0", "1"]
    assert rows(heatmap) == [(dt.date(2024, 7, 1), 0.0, 100.0, 200.0), (dt.date(2024, 9, 1), None, None, None)]


def test_category_filter_touches_lines_only(spark):
    books = Dashboard(Star(shop(spark)), an.SalesFilter(categories=("Books",)))
    assert rows(an.revenue_by_category(books.items)) == [("Books", D("132"))]
    assert books.panels()["kpi_summary"].collect()[0].revenue == D("395.3")


def test_empty_status_selection(spark):
    none = Dashboard(Star(shop(spark)), an.SalesFilter(statuses=()))
    assert rows(an.kpi_summary(none.orders)) == [(D("0"), 0, 0.0, 0.0)]
    assert none.items.count() == 0 and an.monthly_revenue(none.orders).count() == 0


def test_retention_rounds_half_to_even(spark):
    matrix = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 0, 16), (dt.date(2024, 1, 1), 1, 1)], "cohort date, periods_since int, customers bigint"
    )
    got = {r.periods_since: r.retention_pct for r in co.cohort_retention(matrix).collect()}
    assert got == {0: 100.0, 1: 6.2}


def test_upsert_survives_a_batch_that_is_written_twice(spark, odd_dir, tmp_path):
    table = OrderUpsert(spark, str(tmp_path))
    orders = read_raw(spark, odd_dir).orders
    assert table.result().isEmpty()
    table.handle(orders, 0)
    table.handle(orders.where("status = 'Returned'"), 1)
    once = {r.order_id: r for r in table.result().collect()}
    table.handle(orders.where("status = 'Returned'"), 1)
    assert {r.order_id: r for r in table.result().collect()} == once
    assert len(once) == orders.where("order_id is not null").select("order_id").distinct().count()


def test_snapshot_keeps_null_fields(board):
    found = an.snapshot_rows({"retention": board.retention}).collect()
    assert len(found) == board.retention.count() and any('"retention_pct":null' in r.row for r in found)
