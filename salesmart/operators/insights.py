"""Cross-cutting analyses: segment by category, segment by ABC class,
returns and losses, cohort retention and segment migration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import pct_r2
from salesmart.operators.customers import rfm_score_columns, segment_expr
from salesmart.rules import DEFAULT_RULES, Rules

MONEY = "decimal(38,2)"


def segment_category_revenue(lines: DataFrame) -> DataFrame:
    grid = lines.groupBy("customer_segment", "product_category").agg(
        F.sum("total_sales").cast(MONEY).alias("revenue"),
        F.count_distinct("customer_key").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )
    # One window partition per segment over the (segment, category) grid.
    segment_total = F.sum("revenue").over(Window.partitionBy("customer_segment"))
    return grid.withColumn("share_of_segment_pct", pct_r2(F.col("revenue"), segment_total))


def abc_segment_matrix(lines: DataFrame) -> DataFrame:
    grid = lines.groupBy("customer_segment", "abc_classification").agg(
        F.sum("total_sales").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("product_key").alias("products"),
    )
    # The grid has at most (segments + 1) x (classes + 1) rows.
    total = F.sum("revenue").over(Window.partitionBy())
    return grid.withColumn("share_of_total_pct", pct_r2(F.col("revenue"), total))


def returns_and_losses(lines: DataFrame) -> DataFrame:
    returned = F.col("order_quantity") < 0
    loss = F.col("gross_profit") < 0
    zero = F.lit(0).cast(MONEY)
    return lines.groupBy("product_category").agg(
        F.count_if(returned).alias("return_lines"),
        F.coalesce(F.sum(F.when(returned, F.col("total_sales"))), zero).cast(MONEY).alias("return_value"),
        F.count_if(loss).alias("loss_lines"),
        F.coalesce(F.sum(F.when(loss, F.col("gross_profit"))), zero).cast(MONEY).alias("loss_amount"),
    )


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active n months later."""
    active = (
        lines.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", F.trunc("order_date", "month").alias("active_month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_key").agg(F.min("active_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("active_month") - F.year("cohort_month")) * 12
        + (F.month("active_month") - F.month("cohort_month"))
    ).cast("int")
    counts = (
        active.join(cohorts, "customer_key")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        pct_r2("active_customers", "cohort_size").alias("retention_pct"),
    )


def segment_migration(lines: DataFrame, r: Rules = DEFAULT_RULES) -> DataFrame:
    """Customers moving between RFM segments from one year end to the next.

    Lines are reduced to one row per customer and year; running sums over a
    customer's years give the year-end figures, so no line is copied once
    per year.  Each customer contributes one row per year from its first
    purchase year to the last year of the data.
    """
    dated = lines.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    yearly = dated.groupBy("customer_key", F.year("order_date").alias("year")).agg(
        F.count("order_number").alias("_lines"),
        F.sum("total_sales").alias("_value"),
        F.max("order_date").alias("_last"),
    )
    bounds = yearly.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return lines.sparkSession.createDataFrame(
            [], "year int, from_segment string, to_segment string, customers bigint"
        )
    first_year = yearly.groupBy("customer_key").agg(F.min("year").alias("_first"))
    grid = first_year.select(
        "customer_key",
        F.explode(F.sequence(F.col("_first"), F.lit(bounds["hi"]))).alias("year"),
    )
    filled = grid.join(yearly, ["customer_key", "year"], "left")
    w = Window.partitionBy("customer_key").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    year_end = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    state = filled.select(
        "customer_key", "year",
        F.sum("_lines").over(w).alias("total_orders"),
        F.sum("_value").over(w).cast(MONEY).alias("lifetime_value"),
        F.datediff(year_end, F.max("_last").over(w)).alias("days_since_last_purchase"),
    )
    scored = state.withColumns(rfm_score_columns(r)).withColumn("segment", segment_expr())
    prev = Window.partitionBy("customer_key").orderBy("year")
    moves = scored.select(
        "year",
        F.lag("segment", 1).over(prev).alias("from_segment"),
        F.col("segment").alias("to_segment"),
    ).where(F.col("year") > bounds["lo"])
    return moves.groupBy("year", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers")
    ).select(F.col("year").cast("int"), "from_segment", "to_segment", "customers")
