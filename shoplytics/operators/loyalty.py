"""How customers come back: the time to their second purchase, and what won, regained and lost
customers do to revenue from month to month.

Both start from one row per customer and day or month, so a customer with very many orders is small
before its rows meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.columns import REVENUE

_CHANGES = ("won", "regained", "more", "less", "lost")


def repurchase_curve(selected_orders: DataFrame) -> DataFrame:
    """days, at_risk, returned, still_out: the estimated share without a second purchase after ``days``.

    Several orders on one day are one purchase.  Customers with a single purchase count as long as they
    were observed, up to the last order date of all, so recent customers do not pass for lost ones.
    The windows read one row per day or number of days.
    """
    days = F.array_sort(F.collect_set("order_date"))  # at most one entry per calendar day
    first, second = F.get("days", F.lit(0)), F.get("days", F.lit(1))
    waits = selected_orders.groupBy("customer_key").agg(days.alias("days")).select(
        F.datediff(second, first).alias("wait"), F.when(second.isNull(), first).alias("only"), F.array_max("days").alias("last")
    )
    groups = waits.groupBy("wait", "only").agg(F.count(F.lit(1)).alias("n"), F.max("last").alias("last"))
    observed = F.datediff(F.max("last").over(Window.partitionBy()), "only")
    per_wait = (
        groups.select(F.coalesce("wait", observed).alias("days"), "n", F.when(F.col("wait").isNotNull(), F.col("n")).alias("back"))
        .groupBy("days")
        .agg(F.sum("n").alias("ended"), F.coalesce(F.sum("back"), F.lit(0)).alias("returned"))
    )
    later = Window.orderBy(F.desc("days"))
    so_far = Window.orderBy("days")
    risk = per_wait.withColumn("at_risk", F.sum("ended").over(later)).where("returned > 0")
    stay = 1 - F.col("returned") / F.col("at_risk")
    return risk.select("days", "at_risk", "returned", F.product(stay).over(so_far).alias("still_out"))


def monthly_revenue_bridge(selected_orders: DataFrame) -> DataFrame:
    """Per month with orders: the revenue of the calendar month before, what changed it, and its own.

    ``won`` and ``regained`` are the spend of customers who buy for the first time, or again after at
    least a month without orders; ``more`` and ``less`` are changes of those who bought in both months,
    and ``lost`` is what the others had spent.  previous_revenue and the five changes add up to revenue.
    """
    month = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")
    spend = selected_orders.groupBy("customer_key", month).agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("spend"))
    own = Window.partitionBy("customer_key").orderBy("month")
    before, change = F.lag("month").over(own), F.col("spend") - F.lag("spend").over(own)
    moves = spend.select(
        "month",
        "spend",
        F.when(before.isNull(), "won")
        .when(before < F.col("month") - 1, "regained")
        .when(change >= 0, "more")
        .otherwise("less")
        .alias("kind"),
        F.when(before == F.col("month") - 1, change).otherwise(F.col("spend")).cast(REVENUE).alias("change"),
        F.coalesce(F.lead("month").over(own) == F.col("month") + 1, F.lit(False)).alias("stays"),
    )

    def entry(at, kind, amount):
        return F.struct(at.alias("month"), kind.alias("kind"), amount.cast(REVENUE).alias("amount"))

    now, following = F.col("month"), F.col("month") + 1
    entries = F.array(
        entry(now, F.col("kind"), F.col("change")),
        entry(now, F.lit("revenue"), F.col("spend")),
        entry(following, F.lit("previous_revenue"), F.col("spend")),
        entry(following, F.lit("lost"), F.when(F.col("stays"), 0).otherwise(-F.col("spend"))),
    )
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0)).cast(REVENUE).alias(kind)
    months = moves.select(F.inline(entries)).groupBy("month").agg(
        *map(total, ("previous_revenue", *_CHANGES, "revenue")), F.bool_or(F.col("kind") == "revenue").alias("ordered")
    )
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1)
    return months.where("ordered").select(label.alias("year_month"), "previous_revenue", *_CHANGES, "revenue")
