"""Loading extracts with bad rows: each row's outcome, and a warehouse that passes every check."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from shop_example import CUSTOMER_ROWS, ITEM_ROWS, ORDER_ROWS, PRODUCT_ROWS, shop
from shoplytics.operators import screening
from shoplytics.operators.screening import load_with_rejects, screen_tables


def counts(df):
    return {(r.table_name, r.outcome): r.rows for r in df.collect()}


def test_rejection_cascades_from_parents_to_children(spark, tmp_path):
    no_email = CUSTOMER_ROWS[0][:2] + (None,) + CUSTOMER_ROWS[0][3:]  # C00001 has two orders with four lines
    raw = shop(spark, customers=[no_email, *CUSTOMER_ROWS[1:]])
    screened = screen_tables(raw, str(tmp_path))
    rejected = {name: df.where("outcome = 'rejected'").collect() for name, df in screened.items()}
    assert [(r.customer_id, r.failed) for r in rejected["customers"]] == [("C00001", ["email_format"])]
    assert {(r.order_id, *r.failed) for r in rejected["shop_orders"]} == {("O000001", "fk_customer"), ("O000003", "fk_customer")}
    assert Counter((r.order_id, *r.failed) for r in rejected["order_items"]) == {
        ("O000001", "fk_order"): 2, ("O000003", "fk_order"): 2,
    }
    assert not rejected["products"]


def test_one_row_of_each_id_stays(spark, tmp_path):
    resent = ORDER_ROWS[0][:3] + ("Returned", "Credit Card")
    wrong = ORDER_ROWS[0][:3] + ("returned", "Credit Card")
    raw = shop(spark, products=PRODUCT_ROWS + [PRODUCT_ROWS[0]] * 2, orders=[*ORDER_ROWS, resent, wrong], items=ITEM_ROWS * 2)
    raw = type(raw)(raw.customers, raw.products, raw.orders.coalesce(1), raw.items)
    screened = screen_tables(raw, str(tmp_path))
    outcomes = [(r.status, r.outcome) for r in screened["shop_orders"].where("order_id = 'O000001'").collect()]
    assert sorted(outcomes) == [("Delivered", "surplus"), ("Returned", "accepted"), ("returned", "rejected")]
    assert screened["products"].where("outcome = 'surplus'").count() == 2
    assert screened["order_items"].where("outcome = 'accepted'").count() == 2 * len(ITEM_ROWS)


def test_lines_are_written_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(screening, "scratch_path", lambda *_: str(tmp_path / "staged"))
    lines = [*ITEM_ROWS, ITEM_ROWS[0], (None, *ITEM_ROWS[0][1:])]
    screened = screen_tables(shop(spark, items=lines), str(tmp_path / "screened"))
    outcomes = Counter(r.outcome for r in screened["order_items"].collect())
    assert outcomes == {"accepted": len(ITEM_ROWS) + 1, "rejected": 1}
    assert {p.name for p in (tmp_path / "staged").iterdir()} == {"customers", "products", "shop_orders"}


def test_clean_shop_loads_whole(spark, tmp_path):
    found = counts(load_with_rejects(shop(spark), str(tmp_path / "warehouse"), str(tmp_path / "screened")))
    assert len(found) == 17
    assert {k: v for k, v in found.items() if v} == {
        ("customers", "accepted"): 4, ("products", "accepted"): 4, ("shop_orders", "accepted"): 6, ("order_items", "accepted"): 7,
        ("dim_customers", "written"): 4, ("dim_products", "written"): 4, ("dim_dates", "written"): 75,
        ("fact_order_items", "written"): 7, ("fact_orders", "written"): 5,
    }


def test_everything_rejected_gives_an_empty_warehouse(spark, tmp_path):
    raw = shop(spark, customers=[], products=[(None, "Kite", "Toys", D("15.00"), D("9.00"))])
    found = counts(load_with_rejects(raw, str(tmp_path / "warehouse"), str(tmp_path / "screened")))
    assert found["shop_orders", "rejected"] == 6 and found["order_items", "rejected"] == 7 and found["products", "rejected"] == 1
    assert all(found[name, "written"] == 0 for name in ("dim_customers", "dim_dates", "fact_orders"))
