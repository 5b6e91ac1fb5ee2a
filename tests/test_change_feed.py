"""The monthly mart and current orders from changes that arrive late, twice and out of order."""

from __future__ import annotations

import random

import pytest
from comparison import assert_same_rows
from shop_example import shop

from shoplytics.operators.warehouse import Star, monthly_kpis
from shoplytics.schemas import ORDERS, RawTables
from shoplytics.sources.raw import read_raw
from shoplytics.streaming.change_feed import CHANGES, OrderChangeFeed
from shoplytics.streaming.current_rows import CurrentRows

STATUSES = ["Delivered", "Returned", "Cancelled", "Shipped", None]


def drawn_changes(raw: RawTables, draw: random.Random) -> list[tuple]:
    """Up to four changes for each order of the tables, with values of other orders; some delete."""
    orders = [tuple(r) for r in raw.orders.collect()]
    changes = []
    for order_id in sorted({o[0] for o in orders if o[0] is not None}):
        for number in range(1, draw.randint(1, 4) + 1):
            _, customer, day, _, payment = draw.choice(orders)
            changes.append((order_id, customer, day, draw.choice(STATUSES), payment, number, draw.random() < 0.2))
    return changes


def test_any_order_of_arrival_gives_the_mart_of_the_last_changes(spark, odd_dir, tmp_path):
    raw, draw = read_raw(spark, odd_dir), random.Random(5)
    changes = drawn_changes(raw, draw)
    newest = {c[0]: c for c in sorted(changes, key=lambda c: c[5])}
    current = [c[:5] for c in newest.values() if not c[6]]
    star = Star(RawTables(raw.customers, raw.products, spark.createDataFrame(current, ORDERS), raw.items))
    expected = monthly_kpis(star.fact_orders)

    arrivals = changes + draw.sample(changes, len(changes) // 3) + [(None, "C1", None, "Delivered", None, 9, False)]
    draw.shuffle(arrivals)
    third = len(arrivals) // 3 + 1
    feed = str(tmp_path / "feed")
    for start in range(0, len(arrivals), third):  # each arrival is met by a new job that resumes the state
        spark.createDataFrame(arrivals[start : start + third], CHANGES).repartition(2).write.mode("append").parquet(feed)
        job = OrderChangeFeed(spark, raw, str(tmp_path / "state"))
        job.run(feed, files_per_batch=1)
    assert_same_rows([tuple(r) for r in job.monthly_kpis().collect()], [tuple(r) for r in expected.collect()], "mart")
    assert_same_rows([tuple(r) for r in job.current_orders().collect()], current, "current orders")
    assert spark.read.parquet(job.received).count() == len(arrivals)


def test_a_deleted_order_stays_deleted(spark, tmp_path):
    raw, feed = shop(spark), str(tmp_path / "feed")
    order = tuple(raw.orders.first())
    spark.createDataFrame([(*order, 2, True)], CHANGES).write.parquet(feed)
    job = OrderChangeFeed(spark, raw, str(tmp_path / "state"))
    job.run(feed)
    spark.createDataFrame([(*order, 1, False)], CHANGES).write.mode("append").parquet(feed)
    job.run(feed)
    assert job.monthly_kpis().isEmpty() and job.current_orders().isEmpty()


@pytest.mark.parametrize("merge_every", [1, 50])
def test_a_batch_handled_again_counts_once(spark, tmp_path, merge_every):
    raw = shop(spark)
    orders = [tuple(r) for r in raw.orders.collect()]
    job = OrderChangeFeed(spark, raw, str(tmp_path))
    job.orders.merge_every = job.places.merge_every = merge_every
    moved = [(*o[:2], orders[0][2], *o[3:], 2, o[0] == "O000003") for o in orders]
    for rows, number in (([(*o, 1, False) for o in orders], 0), (moved, 1), (moved, 1)):
        job.handle(spark.createDataFrame(rows, CHANGES), number)
    current = spark.createDataFrame([m[:5] for m in moved if not m[6]], ORDERS)
    expected = monthly_kpis(Star(RawTables(raw.customers, raw.products, current, raw.items)).fact_orders)
    assert_same_rows([tuple(r) for r in job.monthly_kpis().collect()], [tuple(r) for r in expected.collect()], "mart")


def test_of_changes_with_one_number_the_greatest_row_counts(spark, tmp_path):
    raw = shop(spark)
    order = tuple(raw.orders.where("order_id is not null").first())
    rows = [(*order[:3], status, None, 1, None) for status in (None, "Delivered", "Returned")]
    for arrival in (rows, rows[::-1]):
        job = OrderChangeFeed(spark, raw, str(tmp_path / str(arrival[0][3])))
        for number, row in enumerate(arrival):
            job.handle(spark.createDataFrame([row, row], CHANGES), number)
        assert [r.status for r in job.current_orders().collect()] == ["Returned"]
        assert [r.orders for r in job.monthly_kpis().collect()] == [1]


def test_changed_orders_are_exchanged_by_order_only(spark, tmp_path):
    raw = shop(spark)
    job = OrderChangeFeed(spark, raw, str(tmp_path))
    for number in (0, 1):
        job.handle(spark.createDataFrame([(*o, number, False) for o in raw.orders.collect()], CHANGES), number)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job._moves(1)._jdf.queryExecution().executedPlan().toString()
        # The batch, its keys, the rows they replace, and the revenue of orders.
        assert plan.count("Exchange hashpartitioning(order_id") == plan.count("Exchange") == 4
        assert "Aggregate" not in job.orders.read(1)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("merge_every", [1, 2, 50])
def test_repeated_batches_leave_the_table_as_it_is(spark, tmp_path, merge_every):
    table = CurrentRows(spark, str(tmp_path), ORDERS, "order_id", merge_every=merge_every)
    batch = lambda *rows: spark.createDataFrame([(i, c, None, None, None) for i, c in rows], ORDERS)
    first, second = batch(("a", "1"), ("b", "1"), (None, "1")), batch(("b", "0"), ("c", "2"), ("c", "3"))
    for rows, number in ((first, 0), (second, 1), (second, 1)):
        table.put(rows, number)
    table.merge()
    table.put(second, 1)
    held = sorted((r.order_id, r.customer_id) for r in table.read().collect())
    assert held == [("a", "1"), ("b", "0"), ("c", "3")]
    assert spark.read.parquet(f"{table.merged}/1").count() == 3  # one stored row for each order
