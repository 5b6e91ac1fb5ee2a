"""The star schema and the monthly mart on a worked example, and against reference SQL on odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from comparison import assert_matches_sql
from shop_example import shop

from shoplytics.operators import warehouse_sql as sql
from shoplytics.operators.warehouse import Star
from shoplytics.plans import warehouse as jobs
from shoplytics.schemas import WAREHOUSE_TABLES
from shoplytics.sources.raw import read_raw

day = dt.date.fromisoformat

CASES = [
    ("dim_customers", jobs.dim_customers, sql.DIM_CUSTOMERS_SQL),
    ("dim_products", jobs.dim_products, sql.DIM_PRODUCTS_SQL),
    ("dim_dates", jobs.dim_dates, sql.DIM_DATES_SQL),
    ("order_date_bounds", jobs.order_date_bounds, sql.ORDER_DATE_BOUNDS_SQL),
    ("distinct_categories", jobs.distinct_categories, sql.DISTINCT_CATEGORIES_SQL),
    ("warehouse_audit", jobs.warehouse_audit, sql.WAREHOUSE_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_warehouse_matches_reference_sql(spark, odd_dir, odd_star, name, job, reference):
    assert_matches_sql(job(spark, odd_dir), reference, odd_dir, odd_star, name)


def test_row_counts(spark, odd_dir, odd_star):
    expected = {name: df.count() for name, df in read_raw(spark, odd_dir).by_name().items()}
    expected |= {name: spark.read.parquet(f"{odd_star}/{name}").count() for name in WAREHOUSE_TABLES}
    assert {r.table_name: r.row_count for r in jobs.row_counts(spark, odd_dir).collect()} == expected


CUSTOMERS = [("C1", "TX"), ("C2", "MA"), ("C2", "NV"), (None, "CO")]
PRODUCTS = [("P1", "Lamp", D(60)), ("P1", "Old lamp", D(50)), ("P2", "Book", D(12)), (None, "Kite", D(1))]
ORDERS = [
    ("O1", "C1", day("2024-07-20"), "Delivered"),
    ("O1", "C1", day("2024-07-20"), "Delivered"),
    ("O2", "C2", day("2024-08-01"), "Returned"),
    ("O3", "C9", day("2024-08-02"), "Delivered"),
    ("O4", None, day("2024-08-02"), "Delivered"),
    ("O5", "C1", None, "Delivered"),
    ("O6", "C1", day("2024-08-03"), None),
    ("O7", "C1", day("2024-08-09"), "Cancelled"),
    ("O8", "C1", day("2024-09-09"), "Delivered"),
    (None, "C1", day("2024-08-09"), "Delivered"),
]
ITEMS = [
    ("O1", "P1", 2, D(100), D("0.1")),
    ("O1", "P2", 1, D(20), D(0)),
    *((order, "P2", 1, price, D(0)) for order, price in zip(["O2", "O3", "O4", "O5", "O6", "O7", None], map(D, (20, 30, 40, 10, 8, 7, 5)))),
    ("O2", "P9", 1, D(99), D(0)),
    ("O2", None, 1, D(99), D(0)),
    ("O6", "P2", None, D(99), D(0)),
]


@pytest.fixture(scope="module")
def worked(spark):
    """A made-up shop with repeated, missing and unknown keys.  The tests' figures are worked out by hand:
    a line counts once for each catalog row, an order once for each copy and customer row."""
    return Star(
        shop(
            spark,
            customers=[(i, "Name", "a@b.example", "City", state, day("2024-01-01")) for i, state in CUSTOMERS],
            products=[(i, name, "Things", D(100), cost) for i, name, cost in PRODUCTS],
            orders=[(*row, "Card") for row in ORDERS],
            items=ITEMS,
        )
    )


def test_lines_of_repeated_and_unknown_products(worked):
    found = Counter((r.order_id, r.line_revenue, r.line_cost) for r in worked.fact_order_items.collect())
    assert found == {
        ("O1", D(180), D(120)): 1, ("O1", D(180), D(100)): 1, ("O1", D(20), D(12)): 1, ("O2", D(20), D(12)): 1,
        ("O3", D(30), D(12)): 1, ("O4", D(40), D(12)): 1, ("O5", D(10), D(12)): 1, ("O6", D(8), D(12)): 1,
        ("O6", None, None): 1, ("O7", D(7), D(12)): 1, (None, D(5), D(12)): 1,
    }
    assert Counter(r.product_name for r in worked.items_enriched.collect()) == {"Lamp": 1, "Old lamp": 1, "Book": 9}


def test_orders_of_repeated_and_unknown_customers(worked):
    columns = ["order_id", "customer_key", "date_key", "status", "item_count", "revenue", "cost", "profit"]
    found = {tuple(r) for r in worked.fact_orders.select(*columns).collect()}
    assert worked.fact_orders.count() == 6 and found == {
        ("O1", 1, day("2024-07-20"), "Delivered", 6, D(760), D(464), D(296)),
        ("O2", 2, day("2024-08-01"), "Returned", 1, D(20), D(12), D(8)),
        ("O2", 3, day("2024-08-01"), "Returned", 1, D(20), D(12), D(8)),
        ("O5", 1, None, "Delivered", 1, D(10), D(12), D(-2)),
        ("O6", 1, day("2024-08-03"), None, 2, D(8), D(12), D(-4)),
        ("O7", 1, day("2024-08-09"), "Cancelled", 1, D(7), D(12), D(-5)),
    }
    served = {(r.order_id, r.year_month, r.state) for r in worked.orders_enriched.collect()}
    assert served == {
        ("O1", "2024-07", "TX"), ("O2", "2024-08", "MA"), ("O2", "2024-08", "NV"), ("O6", "2024-08", "TX"), ("O7", "2024-08", "TX"),
    }


def test_monthly_mart_of_repeated_keys(worked):
    assert [tuple(r) for r in worked.monthly_kpis().collect()] == [
        ("2024-07", 1, 1, D(760), D(296), 760.0),
        ("2024-08", 1, 2, D(40), D(16), 40.0),
    ]


def test_schemas(spark, small_dir):
    s = jobs.star(spark, small_dir)
    assert [f"{f.name}:{f.dataType.simpleString()}" for f in s.fact_orders.schema.fields] == [
        "order_id:string", "customer_key:bigint", "date_key:date", "status:string", "payment_method:string",
        "item_count:bigint", "revenue:decimal(38,6)", "cost:decimal(38,2)", "profit:decimal(38,6)",
    ]
    assert s.dim_dates.schema["full_date"].dataType.simpleString() == "timestamp_ntz"
    assert s.dim_customers.schema["customer_key"].dataType.simpleString() == "bigint"


def test_keys_dense_and_ordered(spark, mid_dir):
    dim = jobs.dim_customers(spark, mid_dir)
    rows = dim.select("customer_key", "customer_id").orderBy("customer_key").collect()
    assert [r.customer_key for r in rows] == list(range(1, len(rows) + 1))
    ids = [r.customer_id for r in rows]
    non_null = [i for i in ids if i is not None]
    assert non_null == sorted(non_null, key=lambda s: s.encode("utf-8"))
    assert all(i is None for i in ids[len(non_null):])
