"""Streaming upsert of order headers into a current-orders table keyed by order_id.

The row of an order's latest batch stays; among several in one batch, the greatest whole row.  The
written table holds one row per order after each run (see :mod:`shoplytics.streaming.current_rows`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.schemas import ORDERS
from shoplytics.streaming.current_rows import CurrentRows
from shoplytics.streaming.incremental import stream_source


class OrderUpsert:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        state = state_dir.rstrip("/")
        self.checkpoint = f"{state}/checkpoint"
        self.current = CurrentRows(spark, f"{state}/current_orders", ORDERS, "order_id")

    def handle(self, orders: DataFrame, batch_id: int) -> None:
        """Store one batch of headers; storing it again changes nothing."""
        self.current.put(orders, batch_id)

    def run(self, orders_path: str, files_per_batch: int | None = None) -> None:
        reader = self.spark.readStream.schema(ORDERS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        query = (
            reader.parquet(stream_source(orders_path))
            .writeStream.foreachBatch(self.handle)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self.current.merge()

    def result(self) -> DataFrame:
        return self.current.read()
