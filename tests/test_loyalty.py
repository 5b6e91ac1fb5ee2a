"""Returning customers against plain counts over the same orders."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest

from shoplytics.operators.loyalty import monthly_revenue_bridge, repurchase_curve
from shoplytics.plans import dashboard

SCHEMA = "customer_key long, order_date date, revenue decimal(38,6)"


def drawn_orders():
    draw = random.Random(11)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(draw.choice([0, 1, 2, 31, 40, 75, 100, 200]))
    orders = [(draw.randint(1, 40), day(), draw.choice([D("5"), D("7.5"), None])) for _ in range(90)]
    return orders + [(99, dt.date(2024, 1, 1), D("1"))] * 3 + [(1, dt.date(2024, 11, 2), D("0"))]


def check_curve(rows, orders):
    days = defaultdict(set)
    for customer, day in orders:
        days[customer].add(day)
    last = max(map(max, days.values()))
    waits = [((sorted(d)[1] if len(d) > 1 else last) - min(d), len(d) > 1) for d in days.values()]
    share, expected = 1.0, []
    for wait in sorted({w for w, back in waits if back}):
        at_risk, returned = sum(w >= wait for w, _ in waits), waits.count((wait, True))
        share *= 1 - returned / at_risk
        expected.append((wait.days, at_risk, returned, pytest.approx(share, abs=1e-12)))
    assert [tuple(r) for r in rows] == expected


def test_repurchase_curve(spark):
    orders = drawn_orders()
    check_curve(repurchase_curve(spark.createDataFrame(orders, SCHEMA)).orderBy("days").collect(), [o[:2] for o in orders])
    assert repurchase_curve(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_repurchase_curve_of_the_shop(spark, odd_dir):
    orders = dashboard.filter_orders(spark, odd_dir).select("customer_key", "order_date").collect()
    check_curve(dashboard.repurchase_curve(spark, odd_dir).orderBy("days").collect(), [tuple(r) for r in orders])


def test_revenue_bridge(spark):
    orders, spend = drawn_orders(), defaultdict(lambda: defaultdict(D))
    for customer, day, revenue in orders:
        spend[day.month][customer] += revenue or 0
    expected = []
    for month in sorted(spend):
        now, before = spend[month], spend.get(month - 1, {})
        earlier = {c for m in spend if m < month for c in spend[m]}
        both = [now[c] - before[c] for c in now if c in before]
        expected.append((
            f"2024-{month:02}", sum(before.values()),
            sum(v for c, v in now.items() if c not in earlier),
            sum(v for c, v in now.items() if c in earlier and c not in before),
            sum(v for v in both if v > 0), sum(v for v in both if v < 0),
            -sum(v for c, v in before.items() if c not in now), sum(now.values()),
        ))
    got = [tuple(r) for r in monthly_revenue_bridge(spark.createDataFrame(orders, SCHEMA)).orderBy("year_month").collect()]
    assert got == expected and all(sum(r[1:7]) == r[7] for r in got)
    assert monthly_revenue_bridge(spark.createDataFrame([], SCHEMA)).isEmpty()
