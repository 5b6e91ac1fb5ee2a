"""Signup-cohort analytics: assignments, activity, the zero-filled matrix and retention.

Retention here follows the dashboard's definition: each cell is a percentage of the cohort's
buyers *in its signup month* (period 0), not of its signups, so values above 100 occur and
periods before the signup month (negative) are kept.

The matrix is cohorts x observed periods.  Both sets are bounded by the number of calendar
months spanned by the data (a few hundred at most), so the period list is one small array
(a scalar subquery) that is exploded next to each cohort; the per-cell counts come from a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.columns import REVENUE, calendar_months_between, ratio, round_half_even
from shoplytics.session import ensure_checkpoint_dir


def cohort_assignments(selected_orders: DataFrame) -> DataFrame:
    """Each selected order with a signup date: its cohort (signup month) and months since signup."""
    return selected_orders.where(F.col("signup_date").isNotNull()).select(
        "order_id",
        "customer_key",
        "order_date",
        F.trunc("signup_date", "month").alias("cohort"),
        calendar_months_between("order_date", "signup_date").alias("periods_since"),
    )


def cohort_activity(assigned: DataFrame) -> DataFrame:
    """Distinct buying customers per (cohort, periods_since)."""
    return assigned.groupBy("cohort", "periods_since").agg(F.count_distinct("customer_key").alias("customers"))


def cohort_matrix(activity: DataFrame) -> DataFrame:
    """Every observed cohort by every observed period, with 0 where the cohort has no buyers."""
    periods = activity.agg(F.array_sort(F.collect_set("periods_since"))).scalar()
    cohorts = activity.select("cohort").distinct()
    grid = cohorts.select("cohort", F.explode(periods).alias("periods_since"))
    return grid.join(activity, ["cohort", "periods_since"], "left").select(
        "cohort", "periods_since", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")
    )


def cohort_retention(matrix: DataFrame) -> DataFrame:
    """Each cell as a percentage of its cohort's period-0 buyers, one decimal, ties to even."""
    base = F.max(F.when(F.col("periods_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    pct = ratio(F.col("customers").cast("double") * 100, base)
    return matrix.select("cohort", "periods_since", "customers", round_half_even(pct, 1).alias("retention_pct"))


def latest_cohort_retention(retention: DataFrame, n: int = 12) -> DataFrame:
    """Retention rows of the n most recent cohorts present, oldest first; periods as computed over all."""
    latest = retention.select("cohort").distinct().orderBy(F.desc("cohort")).limit(n)
    return retention.join(F.broadcast(latest), "cohort", "left_semi").orderBy("cohort", "periods_since")


def cohort_retention_wide(retention: DataFrame) -> DataFrame:
    """Heatmap form: one row per cohort, one column per period (named by its value), oldest first.

    The small grid is stored first, because ``pivot`` reads it once for its columns and once for its cells.
    """
    ensure_checkpoint_dir(retention.sparkSession)
    return retention.checkpoint().groupBy("cohort").pivot("periods_since").agg(F.first("retention_pct")).orderBy("cohort")


def repeat_purchase_rate(assigned: DataFrame) -> DataFrame:
    """Per cohort: buyers, buyers with two or more distinct orders, and their ratio."""
    per_customer = assigned.groupBy("cohort", "customer_key").agg(F.count_distinct("order_id").alias("_orders"))
    grouped = per_customer.groupBy("cohort").agg(
        F.count_if(F.col("_orders") >= 1).alias("buyers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"),
    )
    return grouped.withColumn("repeat_rate", ratio("repeat_buyers", "buyers"))


def cohort_revenue_retention(selected_orders: DataFrame) -> DataFrame:
    """Revenue per observed (cohort, periods_since) cell and its percentage of the cohort's
    period-0 revenue (one decimal, ties to even; NULL without period-0 revenue).  The revenue
    view of the buyer retention grid; one window per cohort spans at most the observed months."""
    assigned = selected_orders.where(F.col("signup_date").isNotNull()).select(
        F.trunc("signup_date", "month").alias("cohort"),
        calendar_months_between("order_date", "signup_date").alias("periods_since"),
        "revenue",
    )
    cells = assigned.groupBy("cohort", "periods_since").agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    base = F.max(F.when(F.col("periods_since") == 0, F.col("revenue"))).over(Window.partitionBy("cohort"))
    pct = ratio(F.col("revenue").cast("double") * 100, base)
    return cells.select("cohort", "periods_since", "revenue", round_half_even(pct, 1).alias("revenue_pct"))


def customer_first_order_lag(selected_orders: DataFrame) -> DataFrame:
    """Per signup cohort: buyers in the selection, and the median and mean days from signup to
    each buyer's first selected order (negative when the order predates the signup date).

    The median is exact (halfway between the two middle values for an even count) and is read
    off a per-cohort histogram of day lags: a cohort contributes one row per distinct lag, so
    no cohort's buyers are ever gathered in one place, however large it is.
    """
    first = (
        selected_orders.where(F.col("signup_date").isNotNull())
        .groupBy("customer_key", "signup_date")
        .agg(F.min("order_date").alias("_first"))
    )
    lags = first.select(
        F.trunc("signup_date", "month").alias("cohort"), F.datediff("_first", "signup_date").alias("lag")
    )
    hist = lags.groupBy("cohort", "lag").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("cohort").orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        "cohort",
        "lag",
        "_n",
        F.sum("_n").over(running).alias("_upto"),
        F.sum("_n").over(Window.partitionBy("cohort")).alias("_buyers"),
    )
    middle = (F.col("_buyers") - 1) / 2.0

    def lag_at(rank):
        return F.min(F.when((F.col("_upto") - F.col("_n") <= rank) & (rank < F.col("_upto")), F.col("lag")))

    grouped = ranked.groupBy("cohort").agg(
        F.max("_buyers").alias("buyers"),
        lag_at(F.floor(middle)).alias("_lo"),
        lag_at(F.ceil(middle)).alias("_hi"),
        F.sum(F.col("lag") * F.col("_n")).alias("_total"),
    )
    return grouped.select(
        "cohort",
        "buyers",
        ((F.col("_lo") + F.col("_hi")) / 2.0).alias("median_days"),
        ratio("_total", "buyers").alias("mean_days"),
    )


def signup_cohort_sizes(customers_dim: DataFrame, activity: DataFrame) -> DataFrame:
    """Signups per signup month (each dimension row counted) beside the period-0 buyer count."""
    signups = (
        customers_dim.where(F.col("signup_date").isNotNull())
        .groupBy(F.trunc("signup_date", "month").alias("cohort"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )
    period0 = activity.where(F.col("periods_since") == 0).select("cohort", F.col("customers").alias("_p0"))
    return signups.join(period0, "cohort", "left").select(
        "cohort", "signups", F.coalesce("_p0", F.lit(0)).cast("long").alias("period0_buyers")
    )
