"""A small, hand-checked shop (made up for the tests) that passes all seventeen checks.

Expected values are worked out by hand from the definitions: lines are counted not units,
identical lines are kept, a return counts as revenue, a cancelled order stays in the facts but
not in the dashboard, one order has no lines, and one order precedes its customer's signup.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from shoplytics.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, RawTables

d = dt.date.fromisoformat

CUSTOMER_ROWS = [
    ("C00001", "Ada North", "ada@example.com", "Austin", "TX", d("2024-07-15")),
    ("C00002", "Bo West", "bo@example.com", "Boston", "MA", d("2024-07-31")),
    ("C00003", "Cy South", "cy@example.org", "Denver", "CO", d("2024-09-10")),
    ("C00004", 'Di "Dee" East, Jr.', "di@example.net", "Reno", "NV", d("2023-01-05")),
]
PRODUCT_ROWS = [
    ("P0001", "Desk Lamp", "Electronics", D("100.00"), D("60.00")),
    ("P0002", "Field Guide", "Books", D("20.00"), D("12.00")),
    ("P0003", "Field Guide", "Books", D("30.00"), D("18.00")),
    ("P0004", "Kite", "Toys", D("15.00"), D("9.00")),
]
ORDER_ROWS = [
    ("O000001", "C00001", d("2024-07-20"), "Delivered", "Credit Card"),
    ("O000002", "C00002", d("2024-08-01"), "Returned", "UPI"),
    ("O000003", "C00001", d("2024-08-15"), "Delivered", "Credit Card"),
    ("O000004", "C00003", d("2024-08-20"), "Delivered", "Debit Card"),
    ("O000005", "C00003", d("2024-09-12"), "Cancelled", "UPI"),
    ("O000006", "C00004", d("2024-10-02"), "Delivered", "UPI"),
]
ITEM_ROWS = [
    ("O000001", "P0001", 2, D("100.00"), D("0.10")),
    ("O000001", "P0002", 1, D("20.00"), D("0.00")),
    ("O000002", "P0003", 3, D("30.00"), D("0.20")),
    ("O000003", "P0002", 1, D("20.00"), D("0.00")),
    ("O000003", "P0002", 1, D("20.00"), D("0.00")),
    ("O000004", "P0001", 1, D("98.00"), D("0.15")),
    ("O000005", "P0001", 1, D("100.00"), D("0.00")),
]


def shop(spark: SparkSession, customers=None, products=None, orders=None, items=None) -> RawTables:
    """The example shop, with any table replaced by other rows."""
    return RawTables(
        customers=spark.createDataFrame(CUSTOMER_ROWS if customers is None else customers, CUSTOMERS),
        products=spark.createDataFrame(PRODUCT_ROWS if products is None else products, PRODUCTS),
        orders=spark.createDataFrame(ORDER_ROWS if orders is None else orders, ORDERS),
        items=spark.createDataFrame(ITEM_ROWS if items is None else items, ORDER_ITEMS),
    )
