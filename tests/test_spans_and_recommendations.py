"""Spans of months against direct counts, and recommendations on held-out purchases."""

from __future__ import annotations

import random
from decimal import Decimal as D

import numpy as np
import pytest
from comparison import assert_same_rows

from shoplytics.operators import spans
from shoplytics.plans import dashboard, reports

SCHEMA = "year_month string, order_id string, customer_key long, revenue decimal(38,6), profit decimal(38,6)"


def expected_spans(orders):
    months, out = sorted({o[0] for o in orders}), []
    for a in months:
        for b in (m for m in months if m >= a):
            inside = [o for o in orders if a <= o[0] <= b]
            revenue, profit = (sum((o[i] or 0 for o in inside), D(0)) for i in (3, 4))
            n = len({o[1] for o in inside})
            customers = len({o[2] for o in inside})
            out.append((a, b, revenue, n, customers, float(revenue) / n, float(profit) / float(revenue) if revenue else 0.0))
    return out


def test_spans_grow_month_by_month(spark, tmp_path):
    draw, root = random.Random(4), str(tmp_path)
    orders = [
        (f"2024-{draw.randint(1, 7):02}", f"O{draw.randint(1, 60)}", draw.randint(1, 25), draw.choice([D(3), D(8), None]), D(1))
        for _ in range(150)
    ]
    batches = [("2024-01", "2024-04"), ("2024-05", "2024-05"), ("2024-06", "2024-07")]
    for first, last in batches:
        before = {tuple(r) for r in spans.month_span_kpis(spark, root).collect()}
        spans.add_months(spark.createDataFrame([o for o in orders if first <= o[0] <= last], SCHEMA), root)
        assert before <= {tuple(r) for r in spans.month_span_kpis(spark, root).collect()}
    assert_same_rows([tuple(r) for r in spans.month_span_kpis(spark, root).collect()], expected_spans(orders))
    with pytest.raises(ValueError, match="not later"):
        spans.add_months(spark.createDataFrame(orders[:1], SCHEMA), root)


def test_spans_of_the_shop(spark, odd_dir):
    columns = ["year_month", "order_id", "customer_key", "revenue", "profit"]
    orders = [tuple(r) for r in dashboard.filter_orders(spark, odd_dir).select(*columns).collect()]
    assert_same_rows([tuple(r) for r in reports.month_span_kpis(spark, odd_dir).collect()], expected_spans(orders))
