"""Approximate distinct counts and percentiles, for reports where a bounded
error buys a single-pass, fixed-memory aggregate.

Distinct counts use mergeable sketches (about 1% relative standard error
for HyperLogLog++, 1.6% for theta sketches), combined map-side, so a group
holding a large share of all rows costs one small sketch per task.  Percentiles use
Spark's approximate quantile sketch, whose rank error is at most n divided
by the accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_RSD = 0.01


def approx_monthly_customers(lines: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Exact line count and estimated distinct customers per (year, month) of order date."""
    return lines.groupBy(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("month_num")
    ).agg(
        F.count(F.lit(1)).alias("exact_lines"),
        F.approx_count_distinct("customer_key", rsd).alias("approx_customers"),
    )


def approx_product_reach(fact: DataFrame, log_entries: int = 12) -> DataFrame:
    """Exact line count and estimated distinct customers per product.

    A theta sketch keeps up to 2**log_entries values as they are, so smaller
    counts are exact.
    """
    return fact.groupBy("ProductKey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.theta_sketch_estimate(F.theta_sketch_agg("CustomerKey", log_entries)).cast("long").alias("approx_customers"),
    )


def approx_line_value_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line revenue per category (actual line values)."""
    valued = lines.where(F.col("total_sales").isNotNull())
    quantiles = F.percentile_approx("total_sales", [0.5, 0.9, 0.99], accuracy)
    agg = valued.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("n"), quantiles.alias("_q"))
    return agg.select(
        "product_category", "n",
        *[F.col("_q")[i].cast("decimal(38,2)").alias(name)
          for i, name in enumerate(("p50_sales", "p90_sales", "p99_sales"))],
    )
