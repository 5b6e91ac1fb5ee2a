"""Warehouse jobs: each takes a SparkSession and the folder holding the raw Parquet extracts
and returns one lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import warehouse as wh
from shoplytics.sources.raw import read_raw


def star(spark: SparkSession, tables_dir: str) -> wh.Star:
    """The star schema over the raw extracts in ``tables_dir``."""
    return wh.Star(read_raw(spark, tables_dir))


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).dim_customers


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).dim_products


def dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).dim_dates


def fact_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).fact_order_items


def fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).fact_orders


def monthly_kpis(spark: SparkSession, tables_dir: str, view_name: str = "mart_monthly_kpis") -> DataFrame:
    """The monthly KPI mart, also registered as a temporary view for SQL users."""
    mart = star(spark, tables_dir).monthly_kpis()
    mart.createOrReplaceTempView(view_name)
    return mart


def orders_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).orders_enriched


def items_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).items_enriched


def order_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return wh.order_date_bounds(s.raw.orders, s.orders_enriched_unkeyed)


def distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.distinct_categories(star(spark, tables_dir).items_enriched)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the four raw tables and the five warehouse tables built from them."""
    s = star(spark, tables_dir)
    return wh.row_counts({**s.raw.by_name(), **s.warehouse().by_name()})


def warehouse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.warehouse_audit(star(spark, tables_dir).warehouse())
