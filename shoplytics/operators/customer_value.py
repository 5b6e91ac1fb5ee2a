"""What each customer is expected to spend in a coming span of days.

The forecast learns from the span of equal length just before: what did customers spend in it, given
how they had bought until then?  The same measures, taken up to the coming span, then give the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.columns import REVENUE
from shoplytics.session import ensure_checkpoint_dir

HABITS = ["recent_revenue", "earlier_revenue", "recent_orders", "earlier_orders", "recency"]


def _habits(start: dt.date, days: int) -> Column:
    """How a customer had bought before ``start``: within the last ``days`` days, and in as many days before.

    Both spans have a fixed length, so that a longer history alone doesn't look like more buying.
    """
    age = F.datediff(F.lit(start), "order_date")
    recent, earlier = age.between(1, days), age.between(days + 1, 2 * days)
    spent = lambda when: F.coalesce(F.sum(F.when(when, F.col("revenue"))), F.lit(0)).cast("double")
    since_last = F.min(F.when(age > 0, age))
    return F.struct(
        spent(recent).alias("recent_revenue"),
        spent(earlier).alias("earlier_revenue"),
        F.count_if(recent).cast("double").alias("recent_orders"),
        F.count_if(earlier).cast("double").alias("earlier_orders"),
        (days / (days + since_last)).alias("recency"),  # from 1 down to 0; null without an earlier order
    )


def _spent_between(first: dt.date, last: dt.date) -> Column:
    within = F.col("order_date").between(F.lit(first), F.lit(last))
    return F.coalesce(F.sum(F.when(within, F.col("revenue"))), F.lit(0)).cast(REVENUE)


def customer_value_forecast(orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """customer_key, forecast_revenue and actual_revenue from ``first`` to ``last``, for every customer
    with an order before ``first``.

    Orders from ``first`` on only enter actual_revenue.  Without a customer who had bought before the
    span that is learned from, the forecast is what customers spent in that span.
    """
    days = (last - first).days + 1
    learned = first - dt.timedelta(days)
    ensure_checkpoint_dir(orders.sparkSession)
    customers = (
        orders.groupBy("customer_key")
        .agg(
            _habits(learned, days).alias("before"),
            _spent_between(learned, first - dt.timedelta(1)).alias("spent"),
            _habits(first, days).alias("now"),
            _spent_between(first, last).alias("actual_revenue"),
        )
        .where(F.col("now.recency").isNotNull())
        .checkpoint()  # one row per customer, read by the fit and by the forecast
    )
    known = customers.where(F.col("before.recency").isNotNull()).select("before.*", F.col("spent").cast("double").alias("label"))
    current = customers.select("customer_key", "now.*", "actual_revenue")
    if known.isEmpty():
        return current.select("customer_key", F.col("recent_revenue").alias("forecast_revenue"), "actual_revenue")
    model = Pipeline(
        stages=[VectorAssembler(inputCols=HABITS, outputCol="_habits"), LinearRegression(featuresCol="_habits", solver="normal", regParam=0.01)]
    ).fit(known)
    return model.transform(current).select(
        "customer_key", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue"), "actual_revenue"
    )
