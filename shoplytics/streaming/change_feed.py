"""Current orders and the monthly KPI mart from a feed of order changes.

A change inserts an order, replaces it whole or deletes it.  Changes are numbered per order; they can
arrive late, twice or in any order, and the highest number decides, also after a deletion.

Each batch of changes is kept as it came.  Then, for the orders that it changes:

1. the change that counted before the batch and the one that counts after it give each order's old and
   new month and customer; an order that moves leaves the old place (-1) and enters the new one (1);
2. the moved orders' revenue and profit are added to their months, and each customer's number of orders
   in a month says whether the month gains or loses the customer.

No month is computed again.  Every table is written batch by batch from what earlier batches left, so a
batch that is repeated after a stop writes the same rows again.

Customers, products and lines are static: they must stay the same for the life of the state folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.functions.columns import REVENUE, ratio, year_month
from shoplytics.operators.warehouse import order_lines_summary, priced_lines
from shoplytics.schemas import ORDERS, RawTables
from shoplytics.session import ensure_checkpoint_dir, scratch_path
from shoplytics.streaming.current_rows import CurrentRows
from shoplytics.streaming.incremental import stream_source

CHANGES = T.StructType(
    ORDERS.fields + [T.StructField("change_number", T.LongType()), T.StructField("deleted", T.BooleanType())]
)
_SUMS = {"orders": "long", "customers": "long", "revenue": REVENUE, "revenue_orders": "long", "profit": REVENUE, "profit_orders": "long"}
_PLACE = "struct<year_month:string,customer_id:string>"


def _place(change: str) -> Column:
    """The month and customer under which an order counts after a change; null if it doesn't count."""
    customer, day = F.col(f"{change}.customer_id"), F.col(f"{change}.order_date")
    counts = ~F.coalesce(f"{change}.deleted", F.lit(False)) & (F.col(f"{change}.status") != "Cancelled")
    known = F.col(f"{change}.change_number").isNotNull() & customer.isNotNull() & day.isNotNull()
    return F.when(counts & known, F.struct(year_month(day).alias("year_month"), customer.alias("customer_id")).cast(_PLACE))


class OrderChangeFeed:
    def __init__(self, spark: SparkSession, raw: RawTables, state_dir: str):
        """``raw`` gives customers, products and lines; its orders are not read."""
        ensure_checkpoint_dir(spark)
        self.spark, self.raw = spark, raw
        self.state = state_dir.rstrip("/")
        self.received = f"{self.state}/received"
        self.mart = f"{self.state}/monthly_kpis"
        self.checkpoint = f"{self.state}/checkpoint"
        self.orders = CurrentRows(spark, f"{self.state}/current_orders", CHANGES, "order_id", newest_by="change_number")
        places = T.StructType.fromDDL(f"place {_PLACE}, orders long")
        self.places = CurrentRows(spark, f"{self.state}/customer_months", places, "place")
        sums = ", ".join(f"{c} {t}" for c, t in _SUMS.items())
        self._mart_schema = T.StructType.fromDDL(f"year_month string, {sums}, after_batch long")
        spark.createDataFrame([], self._mart_schema).write.mode("append").partitionBy("after_batch").parquet(self.mart)

    def _months(self, before_batch: int | None = None) -> DataFrame:
        """Each month's sums after the last batch, or after the last one before ``before_batch``."""
        versions = self.spark.read.schema(self._mart_schema).parquet(self.mart)
        if before_batch is not None:
            versions = versions.where(F.col("after_batch") < before_batch)
        last = versions.agg(F.max("after_batch")).first()[0]
        return versions.where(F.col("after_batch") == F.lit(last)).drop("after_batch")

    @cached_property
    def _static(self) -> tuple[DataFrame, DataFrame]:
        """Revenue and profit per order and rows per customer, summed once a job, not once a batch."""
        inputs = scratch_path(self.spark, "change-feed-inputs")
        order_lines_summary(priced_lines(self.raw.items, self.raw.products)).select(
            "order_id", F.col("line_revenue").cast(REVENUE).alias("revenue"), F.col("line_profit").cast(REVENUE).alias("profit")
        ).write.parquet(f"{inputs}/orders")
        self.raw.customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("customer_rows")).write.parquet(f"{inputs}/customers")
        return self.spark.read.parquet(f"{inputs}/orders"), self.spark.read.parquet(f"{inputs}/customers")

    def _moves(self, batch_id: int) -> DataFrame:
        """place, orders, revenue, profit: -1 where an order no longer counts, 1 where it counts from this batch on."""
        revenue, _ = self._static
        moved = self.orders.replaced(batch_id).select("order_id", _place("before").alias("old"), _place("after").alias("new"))
        moved = moved.where(~F.col("old").eqNullSafe(F.col("new"))).join(revenue, "order_id")
        ends = [F.struct(F.col(c).alias("place"), F.lit(orders).alias("orders")) for c, orders in (("old", -1), ("new", 1))]
        return moved.select(F.inline(F.array(*ends)), "revenue", "profit").where("place is not null")

    def _shares(self, batch_id: int) -> DataFrame:
        """What the moved orders of each customer and month add to that month, and the customer's orders
        in it before the batch (``held``)."""
        _, customers = self._static
        orders, rows = F.col("orders"), F.col("customer_rows")
        shares = self._moves(batch_id).groupBy("place").agg(
            F.sum(orders).alias("orders"),
            *(F.sum(F.col(c) * orders).cast(REVENUE).alias(c) for c in ("revenue", "profit")),
            *(F.sum(F.when(F.col(c).isNotNull(), orders)).alias(f"{c}_orders") for c in ("revenue", "profit")),
        )
        shares = shares.join(customers, F.col("place.customer_id") == F.col("customer_id")).checkpoint()
        held = self.places.read(batch_id, shares.select("place")).withColumnRenamed("orders", "held")
        shares = shares.join(held, "place", "left").withColumn("held", F.coalesce("held", F.lit(0)))
        gained = (F.col("held") + orders > 0).cast("long") - (F.col("held") > 0).cast("long")
        return shares.withColumns({"customers": gained * rows, "revenue": F.col("revenue") * rows, "profit": F.col("profit") * rows})

    def handle(self, changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{self.received}/batch={batch_id}")
        self.orders.put(changes, batch_id)
        shares = self._shares(batch_id).checkpoint()
        self.places.put(shares.select("place", (F.col("held") + F.col("orders")).alias("orders")), batch_id, one_per_key=True)
        added = shares.select("place.year_month", *(F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in _SUMS.items()))
        months = self._months(batch_id).unionByName(added).groupBy("year_month").agg(
            *(F.sum(c).cast(t).alias(c) for c, t in _SUMS.items())
        )
        months.coalesce(1).write.mode("overwrite").parquet(f"{self.mart}/after_batch={batch_id}")

    def run(self, feed_path: str, files_per_batch: int | None = None) -> None:
        """Process the changes that arrived since the last run, then stop."""
        reader = self.spark.readStream.schema(CHANGES)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        query = (
            reader.parquet(stream_source(feed_path))
            .writeStream.foreachBatch(self.handle)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self.orders.merge()
        self.places.merge()

    def current_orders(self) -> DataFrame:
        """One row per order that is not deleted."""
        return self.orders.read().where(~F.coalesce("deleted", F.lit(False))).select(*ORDERS.fieldNames())

    def monthly_kpis(self) -> DataFrame:
        """The monthly mart over the current orders."""
        known = lambda measure: F.when(F.col(f"{measure}_orders") > 0, F.col(measure)).alias(measure)
        months = self._months().where("orders > 0").select("year_month", "orders", "customers", known("revenue"), known("profit"))
        return months.withColumn("aov", ratio("revenue", "orders"))
