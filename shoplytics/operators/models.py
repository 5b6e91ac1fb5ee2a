"""Learned views of the order data, trained with Spark ML on the cluster.

* RFM segments: recency, frequency and monetary value per customer, standardised and grouped
  with k-means (k-means|| initialisation; each iteration is one distributed pass).
* Return propensity: logistic regression on basket, payment method, customer state and timing
  features, trained on a hash-chosen four fifths of the delivered-or-returned orders and scored
  on every order; the held-out fifth measures it.
* Revenue forecast: a least-squares linear trend over the monthly revenue series, fitted from
  five distributed sums (n, sum x, sum y, sum xy, sum xx), extended past the last month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.columns import year_month
from shoplytics.session import ensure_checkpoint_dir

RFM_COLUMNS = ["recency_days", "frequency", "monetary"]


def _kept(features: DataFrame) -> DataFrame:
    """The features, computed once; fitting reads them in every iteration."""
    ensure_checkpoint_dir(features.sparkSession)
    return features.checkpoint()


def rfm_features(selected_orders: DataFrame) -> DataFrame:
    """Per customer_key: days since its last order (as of the last selected order date), distinct
    orders, and summed revenue as a double."""
    as_of = selected_orders.agg(F.max("order_date")).scalar()
    per_customer = selected_orders.groupBy("customer_key").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("monetary"),
    )
    return per_customer.select(
        "customer_key",
        F.datediff(as_of, "_last").cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        "monetary",
    )


def kmeans_segments(features: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """customer_key, the RFM values and segment (0..k-1), from k-means on standardised RFM."""
    features = _kept(features)
    assembler = VectorAssembler(inputCols=RFM_COLUMNS, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    return model.transform(features).select("customer_key", *RFM_COLUMNS, F.col("segment").cast("int"))


def _order_features(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "status",
        F.coalesce(F.col("item_count").cast("double"), F.lit(0.0)).alias("item_count_f"),
        F.log1p(F.greatest(F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_revenue"),
        F.coalesce("payment_method", F.lit("(none)")).alias("payment"),
        F.coalesce("state", F.lit("(none)")).alias("state_key"),
        F.coalesce(F.month("order_date").cast("double"), F.lit(0.0)).alias("month_of_year"),
        F.coalesce(F.weekday("order_date").cast("double"), F.lit(0.0)).alias("weekday"),
        F.coalesce(F.datediff("order_date", "signup_date").cast("double"), F.lit(0.0)).alias("tenure_days"),
        (F.col("status") == F.lit("Returned")).cast("double").alias("label"),
        (F.abs(F.xxhash64("order_id")) % 5 == 0).alias("_holdout"),
    )


def return_propensity(orders: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> tuple[DataFrame, float]:
    """Score every given order with P(returned); returns (scores, held-out area under ROC).

    Trained on delivered-or-returned orders outside the hash-chosen hold-out fifth.  Measures and
    dates that are NULL count as 0.
    """
    data = _kept(_order_features(orders))
    labelled = data.where(F.col("status").isin("Delivered", "Returned"))
    stages = [
        StringIndexer(inputCol="payment", outputCol="_pay_ix", handleInvalid="keep"),
        StringIndexer(inputCol="state_key", outputCol="_state_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_pay_ix", "_state_ix"], outputCols=["_pay_oh", "_state_oh"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["item_count_f", "log_revenue", "month_of_year", "weekday", "tenure_days", "_pay_oh", "_state_oh"],
            outputCol="_raw",
        ),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg_param, maxIter=max_iter),
    ]
    model = Pipeline(stages=stages).fit(labelled.where(~F.col("_holdout")))
    held_out = model.transform(labelled.where(F.col("_holdout")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held_out)
    scores = model.transform(data).select(
        "order_id", "status", vector_to_array("probability")[1].alias("return_probability")
    )
    return scores, float(auc)


def full_months(selected_orders: DataFrame, date_range: tuple[dt.date, dt.date]) -> DataFrame:
    """The orders of months that lie whole within ``date_range`` and had ended by the last order in it.

    Orders dated outside the range are mistyped, and a month that has only begun says nothing about
    the trend.
    """
    first, last = map(F.lit, date_range)
    dated = selected_orders.where(F.col("order_date").between(first, last))
    as_of = dated.agg(F.max("order_date")).scalar()
    return dated.where((F.trunc("order_date", "month") >= first) & (F.last_day("order_date") <= as_of))


def monthly_revenue_forecast(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Observed months with their fitted trend, plus ``horizon`` forecast months after the last one.

    x is the number of calendar months since the first month; the line minimises squared error
    over the observed (year_month, revenue) points with non-null revenue.
    """
    month_start = F.to_date(F.concat(F.col("year_month"), F.lit("-01")))
    points = monthly.where(F.col("revenue").isNotNull()).select(
        "year_month", month_start.alias("_month"), F.col("revenue").cast("double").alias("_y")
    )
    first = points.agg(F.min("_month")).scalar()
    xy = points.withColumn("_first", first).withColumn("_x", F.months_between("_month", "_first").cast("double"))
    fit = xy.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("_x").alias("sx"),
        F.sum("_y").alias("sy"),
        F.sum(F.col("_x") * F.col("_y")).alias("sxy"),
        F.sum(F.col("_x") * F.col("_x")).alias("sxx"),
        F.max("_x").alias("_last_x"),
        F.first("_first").alias("_first"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    line = fit.select(
        slope.alias("slope"),
        ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"),
        "_last_x",
        "_first",
    )
    coef = line.select(F.struct("slope", "intercept").alias("c")).scalar()
    observed = xy.select(
        "year_month",
        F.col("_y").alias("revenue"),
        (coef.getField("intercept") + coef.getField("slope") * F.col("_x")).alias("trend"),
        F.lit(False).alias("is_forecast"),
    )
    future = line.select(
        "slope", "intercept", "_first", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"), "_last_x"
    ).select(
        year_month(F.add_months("_first", (F.col("_last_x") + F.col("_h")).cast("int"))).alias("year_month"),
        F.lit(None).cast("double").alias("revenue"),
        (F.col("intercept") + F.col("slope") * (F.col("_last_x") + F.col("_h"))).alias("trend"),
        F.lit(True).alias("is_forecast"),
    )
    return observed.unionByName(future)
