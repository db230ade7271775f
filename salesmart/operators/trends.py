"""Seasonal and year-over-year sales trends by product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.features import season
from salesmart.operators.marts import with_previous


def seasonal_sales(lines: DataFrame) -> DataFrame:
    """Revenue and line count by category and season, all years pooled."""
    seasons = lines.withColumn("season", season(F.month("order_date")))
    return (
        seasons.groupBy("product_category", "season")
        .agg(F.sum("total_sales").cast("decimal(38,2)").alias("season_sales"),
             F.count("order_number").alias("order_count"))
        .orderBy(F.col("product_category").asc_nulls_first(), F.col("season").asc_nulls_first())
    )


def yoy_growth(lines: DataFrame) -> DataFrame:
    """Yearly revenue per category with the previous present year's revenue and growth."""
    yearly = lines.groupBy("product_category", "order_year").agg(
        F.sum("total_sales").cast("decimal(38,2)").alias("yearly_sales")
    )
    out = with_previous(yearly, ["product_category"], [F.col("order_year").asc_nulls_first()],
                        "yearly_sales", "previous_year_sales", "yoy_growth_pct")
    return out.orderBy(F.col("product_category").asc_nulls_first(),
                       F.col("order_year").asc_nulls_first())
