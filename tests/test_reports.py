"""Reports against the single panels, reference SQL, and figures worked out by hand."""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal as D

import pytest
from comparison import assert_matches_sql
from shop_example import CUSTOMER_ROWS, ITEM_ROWS, ORDER_ROWS, PRODUCT_ROWS, shop

from shoplytics.operators import analytics as an
from shoplytics.operators.reconciliation import revenue_reconciliation
from shoplytics.operators.reports_sql import REVENUE_RECONCILIATION_SQL
from shoplytics.operators.warehouse import ServedStar
from shoplytics.plans import reports
from shoplytics.plans.dashboard import Dashboard


def _panels_of_month(warehouse, month):
    year, number = map(int, month.split("-"))
    last = calendar.monthrange(year, number)[1]
    board = Dashboard(ServedStar(warehouse), an.SalesFilter(dt.date(year, number, 1), dt.date(year, number, last)))
    board.keep_selection()
    panels = board.panels()
    kpi = panels["kpi_summary"].first().asDict()
    out = [("kpi", name, float(value)) for name, value in kpi.items()]
    for panel, name, label in (
        ("category", "revenue_by_category", "category"),
        ("product", "top_products", "product_name"),
        ("payment", "revenue_by_payment", "payment_method"),
    ):
        out += [(panel, r[label], None if r.revenue is None else float(r.revenue)) for r in panels[name].collect()]
    return [(month, *row) for row in out]


def test_reconciliation_matches_reference_sql(spark, odd_dir, odd_star):
    assert_matches_sql(reports.revenue_reconciliation(spark, odd_dir), REVENUE_RECONCILIATION_SQL, odd_dir, odd_star)


def test_reconciliation_by_hand(spark):
    """Each loss and the doubled customer change exactly one stage."""
    extra = [
        ("O000001", "P9999", 1, D("1.00"), D("0.00")),  # unknown product
        ("O999999", "P0001", 1, D("2.00"), D("0.00")),  # unknown order
        (None, "P0001", 1, D("4.00"), D("0.00")),
        ("O000007", "P0001", 1, D("8.00"), D("0.00")),  # order of an unknown customer
        ("O000001", "P0001", None, D("16.00"), D("0.00")),  # no revenue
    ]
    stray = ("O000007", "C99999", dt.date(2024, 8, 1), "Delivered", "UPI")
    raw = shop(spark, customers=[*CUSTOMER_ROWS, CUSTOMER_ROWS[2]], products=PRODUCT_ROWS, orders=[*ORDER_ROWS, stray], items=[*ITEM_ROWS, *extra])
    found = [tuple(r) for r in revenue_reconciliation(raw).orderBy("step").collect()]
    assert found == [
        (1, "raw", 12, D("510.300000")),
        (2, "known_product", 11, D("509.300000")),
        (3, "known_order", 9, D("503.300000")),
        (4, "known_customer", 8, D("495.300000")),
        (5, "order_fact", 10, D("678.600000")),  # C00003 twice: 83.30 and the cancelled 100.00 again
        (6, "monthly_mart", 8, D("478.600000")),
    ]


def test_reconciliation_of_empty_tables(spark):
    found = revenue_reconciliation(shop(spark, customers=[], products=[], orders=[], items=[])).collect()
    assert len(found) == 6 and all((r.lines, r.revenue) == (0, D("0")) for r in found)
