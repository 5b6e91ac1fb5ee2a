"""The spending forecast: accuracy on the last quarter of the shop, and what may not sway it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shoplytics.operators.customer_value import customer_value_forecast

SCHEMA = "customer_key long, order_date date, revenue decimal(38,6)"
FIRST, LAST = dt.date(2025, 4, 1), dt.date(2025, 6, 30)


def forecast(spark, orders):
    rows = customer_value_forecast(spark.createDataFrame(orders, SCHEMA), FIRST, LAST).collect()
    assert len(rows) == len({r.customer_key for r in rows})
    return {r.customer_key: (r.forecast_revenue, r.actual_revenue) for r in rows}


def test_steady_customers_and_later_orders(spark):
    """Customers buy for their number every month; what happens from April on is only reported."""
    months = [dt.date(2024, 7, 5) + dt.timedelta(30 * m) for m in range(9)]
    before = [(c, day, D(c)) for c in range(1, 41) for day in months] + [(50, months[0], None)]
    quiet = forecast(spark, before)
    later = [(1, FIRST, D(9000)), (1, LAST, None), (2, LAST + dt.timedelta(1), D(7)), (60, FIRST, D(5))]
    busy = forecast(spark, before + later)
    assert set(quiet) == set(busy) == {*range(1, 41), 50}
    assert {c: f for c, (f, _) in quiet.items()} == {c: f for c, (f, _) in busy.items()}
    assert {c: a for c, (_, a) in busy.items() if a} == {1: D(9000)}
    assert all(abs(quiet[c][0] - 3 * c) < 6 for c in range(1, 41))  # three orders in a quarter


def test_without_earlier_customers(spark):
    assert forecast(spark, []) == {}
    assert forecast(spark, [(1, dt.date(2025, 3, 1), D(8)), (2, FIRST, D(1))]) == {1: (8.0, D(0))}
