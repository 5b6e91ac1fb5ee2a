"""Repairs against plain matching in memory, and a second repair that finds nothing."""

from __future__ import annotations

from shop_example import CUSTOMER_ROWS, ITEM_ROWS, ORDER_ROWS, shop

from shoplytics.operators import repair
from shoplytics.operators.repair import find_repairs


def test_ambiguous_and_unknown_values_stay(spark):
    twin = ("c00001", *CUSTOMER_ROWS[0][1:])
    orders = [
        ("O000001", " C00001", *ORDER_ROWS[0][2:]),  # two customers match
        ("O000002", " C00002 ", ORDER_ROWS[1][2], "RETURNED", "UPI"),
        ("O000003", None, ORDER_ROWS[2][2], "Canceled", "upi"),
        ("O000004", "C7", ORDER_ROWS[3][2], None, "upi"),
    ]
    found = {tuple(r)[1:] for r in find_repairs(shop(spark, customers=[*CUSTOMER_ROWS, twin], orders=orders, items=ITEM_ROWS[:3])).collect()}
    assert found == {
        ("customer_id", " C00002 ", "C00002", 1), ("status", "RETURNED", "Returned", 1), ("payment_method", "UPI", "upi", 1),
    }


def test_only_keys_that_match_an_unknown_value_are_grouped(spark, monkeypatch):
    values = spark.createDataFrame([(v,) for v in (" k1 ", "k2", "K3", "K3", "k4", None)], "id string")
    keys = spark.createDataFrame([(k,) for k in ("k1", "k2", "k2", "k3", None)], "key string")
    for many in (repair.MANY_KEYS, 0):
        monkeypatch.setattr(repair, "MANY_KEYS", many)
        found = repair.reference_repairs(values, "id", keys)
        assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in found.collect()} == {(" k1 ", "k1", 1), ("K3", "k3", 2)}
