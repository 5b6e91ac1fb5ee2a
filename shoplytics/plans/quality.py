"""Data-quality jobs: each takes a SparkSession and the folder holding the raw Parquet extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import quality as q
from shoplytics.sources.raw import read_raw


def quality_report(
    spark: SparkSession, tables_dir: str, date_range: tuple[dt.date, dt.date] = q.DEFAULT_DATE_RANGE
) -> DataFrame:
    return q.quality_report(read_raw(spark, tables_dir), q.default_rules(date_range))


def quality_summary(
    spark: SparkSession, tables_dir: str, date_range: tuple[dt.date, dt.date] = q.DEFAULT_DATE_RANGE
) -> DataFrame:
    return q.quality_summary(quality_report(spark, tables_dir, date_range))


def invalid_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.invalid_emails(read_raw(spark, tables_dir).customers)


def orphan_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.orphan_foreign_keys(read_raw(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.duplicate_keys(read_raw(spark, tables_dir))


def order_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.order_status_changes(read_raw(spark, tables_dir).orders)


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw(spark, tables_dir)
    return q.orders_without_lines(raw.orders, raw.items)


def raw_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.raw_table_profile(read_raw(spark, tables_dir))
