"""Approximate, sampled, graph and learned jobs, each checked against an exact or brute-force
answer, held-out accuracy, or an exact round trip."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile
from collections import defaultdict
from decimal import Decimal as D

import numpy as np
import pytest

from shoplytics.operators import approx, identity, models
from shoplytics.operators.analytics import frequently_bought_together
from shoplytics.operators.roundtrip import csv_roundtrip
from shoplytics.plans import warehouse
from shoplytics.schemas import CUSTOMERS, RawTables
from shoplytics.sources.raw import read_raw


def test_heavy_hitters(spark, odd_dir):
    items = read_raw(spark, odd_dir).items
    counts = defaultdict(int)
    for r in items.select("product_id").collect():
        if r.product_id is not None:
            counts[r.product_id] += 1
    n = sum(counts.values())
    got = {r.product_id: r.lines_estimate for r in approx.heavy_hitter_products(items).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.005 * n for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)


@pytest.mark.parametrize("k", [100, 7, 5])
def test_stratified_sample(spark, odd_dir, k):
    orders = read_raw(spark, odd_dir).orders
    months = defaultdict(set)
    for r in orders.collect():
        if r.order_id is not None and r.order_date is not None:
            months[r.order_date.strftime("%Y-%m")].add(r.order_id)
    sample = approx.stratified_order_sample(orders, k=k, seed=11)
    got = defaultdict(list)
    for r in sample.collect():
        got[r.year_month].append(r.order_id)
    assert set(got) == set(months)
    for m, ids in months.items():
        assert len(got[m]) == len(set(got[m])) == min(k, len(ids))
        assert set(got[m]) <= ids
    again = {(r.year_month, r.order_id) for r in approx.stratified_order_sample(orders, k=k, seed=11).collect()}
    assert again == {(m, i) for m, ids in got.items() for i in ids}


def _components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = defaultdict(list)
    for cid, email in rows:
        if cid is None:
            continue
        parent.setdefault(cid, cid)
        key = email.strip(" ").lower() if email is not None else ""
        if key:
            by_email[key].append(cid)
    for ids in by_email.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for cid in parent:
        groups[find(cid)].append(cid)
    return {cid: (min(g), len(g)) for g in groups.values() for cid in g}


def test_identity_clusters_match_union_find(spark):
    # Made-up customer records: a chain through three emails, case and blank variants, an
    # empty and a null email, a repeated row and a repeated id.
    people = [
        ("C9", "a@x.io"), ("C5", "A@X.IO "), ("C5", "b@x.io"), ("C2", "b@x.io"), ("C2", "c@x.io"),
        ("C7", " c@x.io"), ("C1", None), ("C3", ""), ("C4", ""), ("C4", "solo@x.io"), ("C4", "solo@x.io"),
        (None, "a@x.io"), ("C8", "d@x.io"), ("C6", "D@x.io"),
    ]
    rows = [(cid, "n", email, None, None, None) for cid, email in people]
    customers = spark.createDataFrame(rows, CUSTOMERS)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(customers).collect()}
    assert got == _components(people)


def test_identity_clusters_on_odd_tables(spark, odd_dir):
    customers = read_raw(spark, odd_dir).customers
    expected = _components([(r.customer_id, r.email) for r in customers.collect()])
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(customers).collect()}
    assert got == expected


def test_kmeans_recovers_separated_groups(spark):
    rng = np.random.default_rng(3)
    centers = [(5.0, 1.0, 50.0), (200.0, 2.0, 300.0), (30.0, 12.0, 2000.0)]
    rows, truth = [], {}
    for g, (r, f, m) in enumerate(centers):
        for i in range(60):
            key = g * 1000 + i
            rows.append((key, float(r + rng.normal(0, 1)), float(f + rng.normal(0, 0.2)), float(m + rng.normal(0, 5))))
            truth[key] = g
    features = spark.createDataFrame(rows, "customer_key bigint, recency_days double, frequency double, monetary double")
    got = {r.customer_key: r.segment for r in models.kmeans_segments(features, k=3, seed=1).collect()}
    mapping = defaultdict(set)
    for key, g in truth.items():
        mapping[g].add(got[key])
    assert all(len(s) == 1 for s in mapping.values()) and len({next(iter(s)) for s in mapping.values()}) == 3


def test_return_model_learns_a_signal(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(3000):
        pay = ["Wallet", "Credit Card", "Gift Card"][i % 3]
        returned = rng.random() < (0.8 if pay == "Wallet" else 0.05)
        day = dt.date(2024, 7, 1) + dt.timedelta(days=int(i % 300))
        rows.append((f"O{i}", 1, day, "Returned" if returned else "Delivered", pay, 2, D("50.000000"),
                     D("30.00"), D("20.000000"), day, day.strftime("%Y-%m"), dt.date(2024, 1, 1), "TX"))
    schema = ("order_id string, customer_key bigint, date_key date, status string, payment_method string, "
              "item_count bigint, revenue decimal(38,6), cost decimal(38,2), profit decimal(38,6), order_date date, "
              "year_month string, signup_date date, state string")
    scores, auc = models.return_propensity(spark.createDataFrame(rows, schema))
    assert auc > 0.85
    assert scores.count() == 3000
    probs = [r.return_probability for r in scores.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_forecast_matches_least_squares(spark):
    months = ["2024-01", "2024-02", "2024-04", "2024-05", "2024-07"]
    revenue = [10.0, 14.0, 19.0, 26.0, 31.0]
    monthly = spark.createDataFrame(
        [(m, D(str(v))) for m, v in zip(months, revenue)], "year_month string, revenue decimal(38,6)"
    )
    got = {r.year_month: r for r in models.monthly_revenue_forecast(monthly, horizon=2).collect()}
    x = np.array([0, 1, 3, 4, 6], dtype=float)
    slope, intercept = np.polyfit(x, np.array(revenue), 1)
    for m, xi in zip(months, x):
        assert got[m].trend == pytest.approx(intercept + slope * xi) and not got[m].is_forecast
    assert got["2024-08"].trend == pytest.approx(intercept + slope * 7) and got["2024-08"].is_forecast
    assert got["2024-09"].trend == pytest.approx(intercept + slope * 8) and got["2024-09"].revenue is None


def test_only_full_months_count(spark):
    days = ["2023-01-05", "2024-07-01", "2024-07-31", "2024-08-31", "2024-09-15", "2027-01-01"]
    orders = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "order_date date")
    found = models.full_months(orders, (dt.date(2024, 7, 1), dt.date(2025, 12, 31)))
    assert [str(r.order_date) for r in found.collect()] == days[1:4]


def test_csv_roundtrip_is_lossless(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "extracts")
    for r in csv_roundtrip(read_raw(spark, odd_dir), out).collect():
        assert r.rows_written == r.rows_read == r.rows_matched, r


def test_csv_roundtrip_keeps_awkward_text(spark):
    # Made-up text that CSV readers often mangle.
    awkward = ['a,b', 'say "hi"', '  padded  ', 'line\r\nbreak', 'cr\r', 'nb sp', 'Zoë Ørsted', '"', '', None]
    rows = [(f"C{i}", t, t, t, t, dt.date(2024, 1, 1)) for i, t in enumerate(awkward)]
    base = read_raw(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    raw = RawTables(spark.createDataFrame(rows, CUSTOMERS), base.products, base.orders, base.items)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "extracts")
    got = {r.table_name: r for r in csv_roundtrip(raw, out).collect()}
    assert got["customers"].rows_matched == len(awkward)


def test_first_order_lag_median_matches_brute_force(spark):
    from shoplytics.operators.cohorts import customer_first_order_lag

    d = dt.date
    rows = [
        # Cohort 2023-01: four buyers (even count), one first order before signup (lag -3),
        # one buyer with several orders (only the first counts).
        (1, d(2023, 1, 10), d(2023, 1, 7), D("1")),
        (2, d(2023, 1, 15), d(2023, 1, 20), D("1")),
        (2, d(2023, 1, 15), d(2023, 3, 1), D("1")),
        (3, d(2023, 1, 31), d(2023, 2, 10), D("1")),
        (4, d(2023, 1, 1), d(2023, 1, 1), D("1")),
        # Cohort 2023-02: a single buyer.
        (5, d(2023, 2, 28), d(2023, 4, 1), D("1")),
    ]
    # A hot cohort: many buyers sharing few lag values, plus repeated orders of one buyer.
    for key in range(100, 401):
        rows.append((key, d(2023, 3, 1), d(2023, 3, 1) + dt.timedelta(days=key % 7), D("1")))
    rows += [(100, d(2023, 3, 1), d(2023, 5, 1), D("1"))] * 50
    # A buyer without a signup date belongs to no cohort.
    rows.append((999, None, d(2023, 3, 5), D("1")))
    orders = spark.createDataFrame(rows, "customer_key long, signup_date date, order_date date, revenue decimal(38,6)")

    firsts = {}
    for key, signup, ordered, _ in rows:
        if signup is None:
            continue
        earliest = firsts.get(key, (ordered, signup))[0]
        firsts[key] = min(earliest, ordered), signup
    lags = defaultdict(list)
    for first, signup in firsts.values():
        lags[signup.replace(day=1)].append((first - signup).days)

    got = {r.cohort: r for r in customer_first_order_lag(orders).collect()}
    assert set(got) == set(lags)
    for cohort, values in lags.items():
        assert got[cohort].buyers == len(values)
        assert got[cohort].median_days == pytest.approx(float(np.median(values)))
        assert got[cohort].mean_days == pytest.approx(float(np.mean(values)))


def test_identity_clusters_follow_long_chains(spark):
    order = list(range(600))
    random.Random(3).shuffle(order)
    links = [(f"C{a:04d}", f"chain-{i}@example.com") for i, (a, b) in enumerate(zip(order, order[1:])) for a in (a, b)]
    rows = spark.createDataFrame(links, "customer_id string, email string")
    found = identity.identity_clusters(rows).collect()
    assert len(found) == 600 and {(r.cluster_id, r.cluster_size) for r in found} == {("C0000", 600)}


def test_pairs_of_a_very_large_basket(spark):
    lines = spark.range(1500).selectExpr("'O1' AS order_id", "concat('item ', id) AS product_name")
    pairs = frequently_bought_together(lines)
    assert pairs.count() == 1500 * 1499 // 2 and pairs.where("orders != 1 or name_a >= name_b").isEmpty()
