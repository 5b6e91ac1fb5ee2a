"""Management reports: each takes a SparkSession and the folder holding the raw Parquet extracts
and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import reconciliation, report_pack, spans
from shoplytics.operators.load import open_or_refresh
from shoplytics.plans.dashboard import dashboard
from shoplytics.session import scratch_path
from shoplytics.sources.raw import read_raw


def monthly_report_pack(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The dashboard's panels for every month, from the warehouse in ``warehouse_dir``.

    The warehouse is built from the raw extracts if it is missing or unfinished; otherwise those are
    not read.
    """
    root = warehouse_dir or scratch_path(spark, "warehouse")
    return report_pack.monthly_report_pack(open_or_refresh(spark, tables_dir, root))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation.revenue_reconciliation(read_raw(spark, tables_dir))


def month_span_kpis(spark: SparkSession, tables_dir: str, totals_dir: str | None = None, **params) -> DataFrame:
    """KPIs of every span of months in the selection, from monthly totals written to ``totals_dir``."""
    root = totals_dir or scratch_path(spark, "month-totals")
    board = dashboard(spark, tables_dir, **params)
    board.keep_orders()
    spans.add_months(board.orders, root)
    return spans.month_span_kpis(spark, root)
