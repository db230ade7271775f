"""Data-driven customer and category models on Spark MLlib.

* `rfm_kmeans_clusters`: k-means on log-scaled, standardised recency,
  frequency and monetary value, a data-driven alternative to the fixed
  segment cut-offs.
* `churn_propensity`: logistic regression of "no purchase within the
  horizon" on each customer's history before a cut-off, then applied to
  the full history.
* `category_revenue_forecast`: a least-squares trend per category with a
  multiplicative month-of-year index, fitted by aggregates over the
  monthly series.

All fitting runs on the cluster (MLlib estimators or grouped aggregates);
only model coefficients reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators import customers
from salesmart.session import materialize


def _rfm_features(lines: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    metrics = customers.customer_metrics(lines, as_of)
    return metrics.where(F.col("customer_key").isNotNull()).select(
        "customer_key",
        F.col("days_since_last_purchase").cast("double").alias("recency_days"),
        F.col("total_orders").cast("double").alias("frequency"),
        F.col("lifetime_value").cast("double").alias("monetary"),
    ).na.fill(0.0, ["frequency", "monetary"])


_CLUSTER_FIGURES = {
    "cluster": "int", "cluster_size": "long", "cluster_mean_recency_days": "double", "cluster_mean_frequency": "double",
    "cluster_mean_monetary": "double", "scaled_features": "array<double>",
}


def rfm_kmeans_clusters(lines: DataFrame, k: int = 5, seed: int = 7, as_of: dt.date | None = None) -> DataFrame:
    """One row per customer: R, F, M, cluster id and the cluster's size and mean R, F, M.

    Clusters are numbered by descending mean monetary value, so cluster 0
    always holds the highest spenders.  Customers without any purchase date
    have no recency; they take no part in the fit and get a NULL cluster.
    """
    found = _rfm_features(lines, as_of)
    undated = found.where(F.col("recency_days").isNull()).select(
        "*", *[F.lit(None).cast(kind).alias(name) for name, kind in _CLUSTER_FIGURES.items()])
    dated = found.where(F.col("recency_days").isNotNull())
    if dated.isEmpty():
        return undated
    feats = dated.withColumns({
        "_r": F.log1p(F.greatest(F.col("recency_days"), F.lit(0.0))),
        "_f": F.log1p(F.greatest(F.col("frequency"), F.lit(0.0))),
        "_m": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))),
    })
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster"),
    ])
    model = pipeline.fit(feats)
    assigned = model.transform(feats)
    profile = assigned.groupBy("_cluster").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.avg("recency_days").alias("cluster_mean_recency_days"),
        F.avg("frequency").alias("cluster_mean_frequency"),
        F.avg("monetary").alias("cluster_mean_monetary"),
    )
    # At most k rows: number the clusters by spend.
    profile = profile.withColumn(
        "cluster", (F.row_number().over(Window.orderBy(F.col("cluster_mean_monetary").desc(), "_cluster")) - 1)
        .cast("int"))
    return assigned.join(F.broadcast(profile), "_cluster").select(
        "customer_key", "recency_days", "frequency", "monetary", "cluster", "cluster_size",
        "cluster_mean_recency_days", "cluster_mean_frequency", "cluster_mean_monetary",
        vector_to_array("features").alias("scaled_features"),
    ).unionByName(undated)


def _history_features(lines: DataFrame, as_of: dt.date) -> DataFrame:
    past = lines.where(F.col("order_date") <= F.lit(as_of))
    return past.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).cast("double").alias("recency_days"),
        F.count("order_number").cast("double").alias("frequency"),
        F.log1p(F.greatest(F.coalesce(F.sum("total_sales").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_value"),
        F.datediff(F.max("order_date"), F.min("order_date")).cast("double").alias("tenure_days"),
        F.count_distinct("product_category").cast("double").alias("categories"),
    )


FEATURES = ["recency_days", "frequency", "log_value", "tenure_days", "categories"]


def churn_training_set(lines: DataFrame, cutoff: dt.date, horizon_days: int) -> DataFrame:
    """Features up to `cutoff` and label 1 when no purchase follows within the horizon."""
    feats = _history_features(lines, cutoff)
    end = cutoff + dt.timedelta(days=horizon_days)
    returned = lines.where((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(end))).select(
        "customer_key").distinct().withColumn("_returned", F.lit(1))
    return feats.join(returned, "customer_key", "left").withColumn(
        "label", F.when(F.col("_returned").isNull(), 1.0).otherwise(0.0)).drop("_returned")


def churn_propensity(lines: DataFrame, horizon_days: int = 180, as_of: dt.date | None = None) -> DataFrame:
    """Probability per customer of no purchase in the next `horizon_days`.

    The model learns from the history up to `as_of - horizon` and the
    outcome in the horizon after it, and then scores every customer's
    history up to `as_of` (by default the latest order date).  Without any
    dated history to learn from, the result is empty.
    """
    key_type = lines.schema["customer_key"].dataType.simpleString()
    nothing = lines.sparkSession.createDataFrame(
        [], f"customer_key {key_type}, {', '.join(f'{c} double' for c in FEATURES)}, churn_probability double, horizon_days int")
    if as_of is None:
        as_of = customers.latest_order_date(lines)
    if as_of is None:
        return nothing
    cutoff = as_of - dt.timedelta(days=horizon_days)
    train = churn_training_set(lines, cutoff, horizon_days)
    if train.isEmpty():
        return nothing
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    current = _history_features(lines, as_of)
    scored = model.transform(current)
    return scored.select(
        "customer_key", *FEATURES,
        vector_to_array("probability")[1].alias("churn_probability"),
        F.lit(horizon_days).alias("horizon_days"),
    )


def _month_number(month: str) -> Column:
    return (F.year(month) * 12 + F.month(month)).cast("double")


def monthly_category_revenue(lines: DataFrame) -> DataFrame:
    dated = lines.where(F.col("order_date").isNotNull())
    return dated.groupBy("product_category", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("total_sales").cast("double").alias("revenue"))


def category_revenue_forecast(lines: DataFrame, horizon_months: int = 3) -> DataFrame:
    """Next months' revenue per category: linear trend times a month-of-year index.

    Every category's series runs from its first sale to the last month of all
    sales; months without sales count as zero, so an ended category fades out.
    The trend is the least-squares line of revenue on the month number; the
    index is the mean ratio of actual revenue to trend for each calendar
    month (1 when a month has never been seen).
    """
    # One row per category and month, read for the last month first.
    monthly = materialize(monthly_category_revenue(lines), "monthly-revenue")
    last = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    spans = monthly.groupBy(F.col("product_category").alias("_category")).agg(
        F.min("month").alias("_first"), F.count(F.lit(1)).alias("months_observed"))
    grid = spans.withColumn("_month", F.explode(F.sequence("_first", last, F.expr("interval 1 month"))))
    series = grid.join(
        monthly, grid["_category"].eqNullSafe(monthly["product_category"]) & (grid["_month"] == monthly["month"]), "left"
    ).select(
        F.col("_category").alias("product_category"), F.col("_month").alias("month"), "months_observed",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), _month_number("_month").alias("t"))
    category = Window.partitionBy("product_category")
    fitted = series.withColumns({
        "slope": F.coalesce(F.regr_slope("revenue", "t").over(category), F.lit(0.0)),
        "intercept": F.coalesce(F.regr_intercept("revenue", "t").over(category), F.avg("revenue").over(category)),
    }).withColumn("trend", F.col("intercept") + F.col("slope") * F.col("t"))
    seasonal = fitted.where(F.col("trend") > 0).groupBy(
        F.col("product_category").alias("_category"), F.month("month").alias("_calendar_month")).agg(
        F.avg(F.col("revenue") / F.col("trend")).alias("season_index"))
    ahead = fitted.groupBy("product_category").agg(
        *[F.max(c).alias(c) for c in ("slope", "intercept", "months_observed")]
    ).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon_months)))).withColumn(
        "forecast_month", F.add_months(last, F.col("step")))
    index = F.coalesce("season_index", F.lit(1.0))
    trend = F.col("intercept") + F.col("slope") * _month_number("forecast_month")
    return ahead.join(
        seasonal, F.col("product_category").eqNullSafe(F.col("_category"))
        & (F.month("forecast_month") == F.col("_calendar_month")), "left"
    ).select(
        "product_category", "forecast_month", "step", trend.alias("trend_revenue"), index.alias("season_index"),
        F.greatest(trend * index, F.lit(0.0)).alias("forecast_revenue"), "months_observed",
    )
