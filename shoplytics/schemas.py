"""Declared schemas of the four raw shop extracts and the containers passed between stages.

Every raw column is nullable: the extracts arrive unvalidated, and the quality rules exist to
find missing keys, repeated ids and broken references.  Money is exact decimal throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
FRACTION = T.DecimalType(5, 4)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("unit_cost", MONEY),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("discount", FRACTION),
    ]
)

# Raw table name -> declared schema, in report order.  The order-header extract is stored
# under the name shop_orders.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
}

WAREHOUSE_TABLES = ("dim_customers", "dim_products", "dim_dates", "fact_order_items", "fact_orders")


@dataclass(frozen=True)
class RawTables:
    """The four raw extracts as typed DataFrames."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "shop_orders": self.orders,
            "order_items": self.items,
        }


@dataclass(frozen=True)
class Warehouse:
    """The star schema: three dimensions and two facts."""

    dim_customers: DataFrame
    dim_products: DataFrame
    dim_dates: DataFrame
    fact_order_items: DataFrame
    fact_orders: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}
