"""Business reports: distributions, KPIs, breakdowns, action counts, top-k lists.

Shares of total over a grouped result use a window over that result, whose
row count is bounded by the number of labels (segments, classes,
categories), never by the number of lines.  Top-k lists are ordered limits,
which Spark runs as a per-partition top-k followed by a merge.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart import rules as R
from salesmart.functions import exact_mean, pct_r2

MONEY = "decimal(38,2)"


def _distinct_with_null(cond, key: str):
    """Distinct values of `key` on rows meeting `cond`; a NULL key counts as one value."""
    return F.count_distinct(F.when(cond, F.struct(F.col(key))))


def segment_distribution(customers: DataFrame) -> DataFrame:
    return (
        customers.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("customer_segment").asc_nulls_last())
    )


def abc_distribution(classified: DataFrame) -> DataFrame:
    return (
        classified.groupBy("abc_classification").agg(
            F.count(F.lit(1)).alias("product_count"),
            F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
            F.sum(F.col("revenue_contribution_pct").cast("decimal(38,2)")).cast("double").alias("revenue_pct"),
        ).orderBy(F.col("abc_classification").asc_nulls_first())
    )


def headline_kpi_columns() -> list:
    revenue = F.sum("total_sales").cast(MONEY)
    lines = F.count(F.lit(1))
    return [
        revenue.alias("total_revenue"),
        F.sum("gross_profit").cast(MONEY).alias("total_profit"),
        exact_mean("profit_margin_pct").alias("avg_margin"),
        F.count_distinct(F.struct(F.col("customer_key"))).alias("total_customers"),
        lines.alias("total_orders"),
        F.when(lines == 0, F.lit(0.0)).otherwise(revenue.cast("double") / lines).alias("avg_order_value"),
    ]


def priority_action_columns() -> list:
    return [
        _distinct_with_null(F.col("customer_segment").isin(*R.ATTENTION_SEGMENTS), "customer_key").alias("at_risk_customers"),
        _distinct_with_null(F.col("performance_status") == R.SLOW_MOVER, "product_key").alias("slow_moving_products"),
        F.count_if(F.col("profitability_status") == R.UNPROFITABLE).alias("unprofitable_orders"),
    ]


def opportunity_columns() -> list:
    return [
        _distinct_with_null(F.col("customer_segment") == R.CHAMPIONS, "customer_key").alias("champions"),
        _distinct_with_null(F.col("performance_status") == R.STAR_PRODUCT, "product_key").alias("star_products"),
        F.count_if(F.col("high_value_transaction")).alias("high_value_trans"),
    ]


def headline_kpis(lines: DataFrame) -> DataFrame:
    return lines.agg(*headline_kpi_columns())


def priority_actions(lines: DataFrame) -> DataFrame:
    return lines.agg(*priority_action_columns())


def top_opportunities(lines: DataFrame) -> DataFrame:
    return lines.agg(*opportunity_columns())


def _share_of_all(df: DataFrame, value: str, name: str) -> DataFrame:
    return df.withColumn(name, pct_r2(F.col(value), F.sum(value).over(Window.partitionBy())))


def segment_performance(lines: DataFrame) -> DataFrame:
    seg = lines.groupBy("customer_segment").agg(
        F.count_distinct("customer_key").alias("customer_count"),
        F.sum("total_sales").cast(MONEY).alias("segment_revenue"),
        exact_mean("lifetime_value").alias("avg_lifetime_value"),
        (F.sum("rfm_score").cast("double") / F.nullif(F.count("rfm_score"), F.lit(0))).alias("avg_rfm_score"),
    )
    return _share_of_all(seg, "segment_revenue", "revenue_pct").orderBy(
        F.col("segment_revenue").desc_nulls_last(), F.col("customer_segment").asc_nulls_last()
    )


def category_performance(lines: DataFrame) -> DataFrame:
    cat = lines.groupBy("product_category").agg(
        F.sum("total_sales").cast(MONEY).alias("category_revenue"),
        F.sum("gross_profit").cast(MONEY).alias("category_profit"),
        exact_mean("profit_margin_pct").alias("avg_margin_pct"),
        F.sum("order_quantity").alias("units_sold"),
    )
    return _share_of_all(cat, "category_revenue", "revenue_pct").orderBy(
        F.col("category_revenue").desc_nulls_last(), F.col("product_category").asc_nulls_last()
    )


def top_by(df: DataFrame, measure: str, keys: tuple[str, ...], n: int = 10) -> DataFrame:
    """The first n rows by measure descending, NULL last, ties by keys ascending, NULLs last."""
    return df.orderBy(
        F.col(measure).desc_nulls_last(), *(F.col(k).asc_nulls_last() for k in keys)
    ).limit(n)


def top_cities(lines: DataFrame, n: int = 10) -> DataFrame:
    cities = lines.groupBy("city", "region", "country").agg(
        F.sum("total_sales").cast(MONEY).alias("city_revenue"),
        F.count("order_number").alias("order_count"),
    )
    return top_by(cities, "city_revenue", ("city", "region", "country"), n)


def latest_months(monthly: DataFrame, n: int = 10) -> DataFrame:
    return monthly.orderBy(
        F.col("order_year").desc_nulls_last(), F.col("month_num").desc_nulls_last(),
        F.col("product_category").asc_nulls_last(), F.col("order_month").asc_nulls_last(),
        F.col("quarter").asc_nulls_last(), F.col("season").asc_nulls_last(),
    ).limit(n)


def sample_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows for a quick look."""
    return df.limit(n)


@dataclass(frozen=True)
class InsightReport:
    summary: DataFrame
    segment_performance: DataFrame
    category_performance: DataFrame
    top_cities: DataFrame


def insight_report(lines: DataFrame) -> InsightReport:
    """One row of KPIs, action counts and opportunities, plus the three breakdowns."""
    summary = lines.agg(*headline_kpi_columns(), *priority_action_columns(), *opportunity_columns())
    return InsightReport(summary, segment_performance(lines), category_performance(lines), top_cities(lines))


def row_counts(frames: dict[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """One (name, row_count) row per frame."""
    return reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_column), "row_count")
         for name, df in frames.items()],
    )
