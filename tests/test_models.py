"""Model queries: brute-force assignment, held-out accuracy, least-squares check."""

import datetime as dt
import os
from decimal import Decimal

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from salesmart.operators import models
from salesmart.plans import jobs


def test_kmeans_assigns_nearest_centre_and_explains_variance(spark, data_dir):
    lines = jobs.stored_unified_lines(spark, os.path.join(data_dir, "sf0.01"))
    rows = models.rfm_kmeans_clusters(lines, k=4).where("cluster is not null").collect()
    points = np.array([r.scaled_features for r in rows])
    labels = np.array([r.cluster for r in rows])
    centres = np.array([points[labels == c].mean(axis=0) for c in sorted(set(labels))])
    nearest = np.argmin(((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() > 0.98
    within = sum(((points[labels == c] - centres[c]) ** 2).sum() for c in range(len(centres)))
    total = ((points - points.mean(axis=0)) ** 2).sum()
    assert within < 0.5 * total
    spend = [np.mean([r.monetary for r in rows if r.cluster == c]) for c in range(len(centres))]
    assert spend == sorted(spend, reverse=True)


def test_churn_model_beats_chance_on_held_out_customers(spark, data_dir):
    lines = jobs.stored_unified_lines(spark, os.path.join(data_dir, "sf0.01"))
    as_of = lines.agg(F.max("order_date")).first()[0]
    cutoff = as_of - dt.timedelta(days=360)
    data = models.churn_training_set(lines, cutoff, 180)
    train = data.where(F.pmod(F.xxhash64("customer_key"), F.lit(2)) == 0)
    held_out = data.where(F.pmod(F.xxhash64("customer_key"), F.lit(2)) == 1)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=models.FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(pipeline.fit(train).transform(held_out))
    assert auc > 0.6
    scored = models.churn_propensity(lines)
    probabilities = [r.churn_probability for r in scored.collect()]
    assert probabilities and all(0.0 <= p <= 1.0 for p in probabilities)


def test_forecast_trend_is_least_squares(spark, data_dir):
    lines = jobs.unified_lines(spark, os.path.join(data_dir, "sf0.01"))
    monthly = models.monthly_category_revenue(lines).collect()
    forecast = models.category_revenue_forecast(lines, horizon_months=3).collect()
    by_cat = {}
    for r in monthly:
        by_cat.setdefault(r.product_category, []).append((r.month.year * 12 + r.month.month, r.revenue))
    end = max(t for series in by_cat.values() for t, _ in series)
    for category, seen in by_cat.items():
        seen = dict(seen)
        series = [(t, seen.get(t, 0.0)) for t in range(min(seen), end + 1)]
        t = np.array([s[0] for s in series], dtype=float)
        y = np.array([s[1] for s in series])
        slope, intercept = np.polyfit(t, y, 1)
        rows = sorted((r for r in forecast if r.product_category == category), key=lambda r: r.step)
        last = max(t)
        assert [r.step for r in rows] == [1, 2, 3]
        for r in rows:
            expected = intercept + slope * (last + r.step)
            assert abs(r.trend_revenue - expected) <= 1e-6 * max(1.0, abs(expected))
            month_index = int(last + r.step) - 1
            assert r.forecast_month == dt.date(month_index // 12, month_index % 12 + 1, 1)
            assert r.forecast_revenue >= 0


LINES = "customer_key long, order_number string, order_date date, product_category string, total_sales decimal(18,2), order_quantity long"


def _lines(spark, *rows):
    return spark.createDataFrame([(k, f"O{n}", day, category, Decimal(sales), 1) for n, (k, day, category, sales) in enumerate(rows)], LINES)


def test_customers_without_dates_get_no_cluster(spark):
    day = dt.date(2024, 5, 1)
    rows = [(k, day - dt.timedelta(days=40 * k), "a", 10 * k + 1) for k in range(6)]
    found = {r.customer_key: r for r in models.rfm_kmeans_clusters(_lines(spark, *rows, (99, None, "a", 5)), k=2).collect()}
    assert len(found) == 7 and found[99].cluster is None and found[99].recency_days is None
    assert all(found[k].cluster in (0, 1) for k in range(6))
    undated = _lines(spark, (1, None, "a", 5))
    assert [r.cluster for r in models.rfm_kmeans_clusters(undated).collect()] == [None]
    assert models.churn_propensity(undated).collect() == []
    assert models.category_revenue_forecast(undated).collect() == []


def test_ended_and_unnamed_categories_share_the_forecast_months(spark):
    rows = [(1, dt.date(2024, m, 3), None, 100) for m in range(1, 13)] + [(1, dt.date(2024, m, 3), "ended", 100) for m in (1, 2)]
    found = {(r.product_category, r.forecast_month): r for r in models.category_revenue_forecast(_lines(spark, *rows), 2).collect()}
    assert set(found) == {(c, dt.date(2025, m, 1)) for c in (None, "ended") for m in (1, 2)}
    assert abs(found[None, dt.date(2025, 1, 1)].forecast_revenue - 100) < 1e-6
    assert found["ended", dt.date(2025, 2, 1)].forecast_revenue == 0
