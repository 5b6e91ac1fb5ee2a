"""Streaming jobs fed in many small arrival files (lines partly before their headers), stopped
half way and resumed, must end equal to the batch results."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shoplytics.plans import warehouse
from shoplytics.schemas import  RAW_SCHEMAS
from shoplytics.streaming.quality_counts import KIND, StreamingQualityCounts

CHUNKS = 6


def _lay_out(src_dir: str, dst_dir: str, upto: int, reverse_lines: bool = True) -> None:
    """Copy each raw table into ``dst_dir/{name}.parquet/`` as numbered chunk files, up to chunk ``upto``."""
    for name in ("customers", "products", "shop_orders", "order_items"):
        table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        folder = os.path.join(dst_dir, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        size = -(-table.num_rows // CHUNKS)
        order = list(range(CHUNKS))
        if name == "order_items" and reverse_lines:
            order.reverse()
        for seq, chunk in enumerate(order[:upto]):
            path = os.path.join(folder, f"part-{seq:03d}.parquet")
            if not os.path.exists(path):
                pq.write_table(table.slice(chunk * size, size), path)


@pytest.fixture(scope="module")
def arrivals(small_dir):
    root = tempfile.mkdtemp(prefix="arrivals-")
    return root


def test_streamed_key_rules_are_counted_without_joins(spark, tmp_path):
    # Made-up orders and customers: one repeated id, two orders of unknown customers, one without a customer.
    customers = spark.createDataFrame([("c1",), ("c1",), ("c2",)], "customer_id string")
    orders = spark.createDataFrame([("o1", "c1"), ("o2", "c9"), ("o3", "c9"), ("o3", None)], "order_id string, customer_id string")
    counts = StreamingQualityCounts(spark, str(tmp_path))
    for batch, (name, rows) in enumerate({"shop_orders": orders, "customers": customers}.items()):
        columns = {f.name: f.dataType for schema in RAW_SCHEMAS.values() for f in schema}
        missing = [F.lit(None).cast(t).alias(c) for c, t in columns.items() if c not in rows.columns]
        counts.handle(rows.select("*", *missing, F.lit(name).alias(KIND)), batch)
    counts.handle(rows.select("*", *missing, F.lit(name).alias(KIND)), batch)  # a batch written again counts once
    found = {(r.table, r.check): r.violations for r in counts.report().collect()}
    assert found["customers", "pk_unique"] == 1 and found["shop_orders", "pk_unique"] == 1
    assert found["shop_orders", "fk_customer"] == 3 and found["order_items", "fk_order"] == 0
    plan = counts._key_violations([r for r in counts.rules if r.kind != "satisfies" and r.kind != "not_null"])
    assert "Join" not in plan._jdf.queryExecution().executedPlan().toString()
