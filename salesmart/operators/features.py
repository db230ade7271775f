"""Line-level features: profitability, value bands, price tiers, calendar, flags.

Each function returns column expressions so that callers add many features
in a single projection that stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import rules as R
from salesmart.functions import first_match, pct_r2
from salesmart.rules import DEFAULT_RULES, Rules


def profitability_columns() -> dict[str, Column]:
    """profit_margin_pct and markup_pct, 0 when their base is not positive."""
    sales, cost, profit = F.col("total_sales"), F.col("total_cost"), F.col("gross_profit")
    return {
        "profit_margin_pct": F.when(sales > 0, pct_r2(profit, sales)).otherwise(F.lit(0.0)),
        "markup_pct": F.when(cost > 0, pct_r2(sales - cost, cost)).otherwise(F.lit(0.0)),
    }


def order_value_category(r: Rules = DEFAULT_RULES) -> Column:
    sales = F.col("total_sales")
    return first_match(
        [
            (sales >= r.high_value_sales, R.HIGH_VALUE),
            (sales >= r.medium_value_sales, R.MEDIUM_VALUE),
            (sales >= r.low_value_sales, R.LOW_VALUE),
        ],
        R.MICRO_TRANSACTION,
    )


def profitability_status(r: Rules = DEFAULT_RULES) -> Column:
    """Label from the rounded margin, so 39.995 counts as 40.00."""
    margin = F.col("profit_margin_pct")
    return first_match(
        [
            (margin >= r.highly_profitable_margin, R.HIGHLY_PROFITABLE),
            (margin >= r.profitable_margin, R.PROFITABLE),
            (margin >= r.moderately_profitable_margin, R.MODERATELY_PROFITABLE),
            (margin > 0, R.LOW_PROFIT),
        ],
        R.UNPROFITABLE,
    )


def price_tier(r: Rules = DEFAULT_RULES) -> Column:
    price = F.col("list_price")
    return first_match(
        [(price >= r.premium_price, R.PREMIUM), (price >= r.mid_range_price, R.MID_RANGE)],
        R.BUDGET,
    )


def bulk_order_flag(r: Rules = DEFAULT_RULES) -> Column:
    return F.coalesce(F.col("order_quantity") >= r.bulk_quantity, F.lit(False))


def calendar_columns() -> dict[str, Column]:
    """quarter, month_num, day_of_week (Sunday 1 .. Saturday 7), is_weekend."""
    day = F.dayofweek("order_date")
    return {
        "quarter": F.quarter("order_date"),
        "month_num": F.month("order_date"),
        "day_of_week": day,
        "is_weekend": F.coalesce(day.isin(1, 7), F.lit(False)),
    }


def season(month: Column | None = None) -> Column:
    """Meteorological season of the month; a NULL month falls to Fall."""
    month = F.col("month_num") if month is None else month
    return first_match(
        [
            (month.isin(*R.WINTER_MONTHS), R.WINTER),
            (month.isin(*R.SPRING_MONTHS), R.SPRING),
            (month.isin(*R.SUMMER_MONTHS), R.SUMMER),
        ],
        R.FALL,
    )


def line_feature_columns(r: Rules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """All line features in output order; later ones read earlier ones."""
    return [
        *profitability_columns().items(),
        ("order_value_category", order_value_category(r)),
        ("profitability_status", profitability_status(r)),
        ("price_tier", price_tier(r)),
        ("is_bulk_order", bulk_order_flag(r)),
        *calendar_columns().items(),
        ("season", season()),
    ]


def with_line_features(lines: DataFrame, r: Rules = DEFAULT_RULES, wanted: Container[str] | None = None) -> DataFrame:
    """Add profitability, bands, tier, bulk flag, calendar and season, or those of them that are `wanted`."""
    out = lines
    for name, expr in line_feature_columns(r):
        if wanted is None or name in wanted:
            out = out.withColumn(name, expr)
    return out


def business_flags() -> dict[str, Column]:
    """needs_attention and high_value_transaction; never NULL."""
    segment = F.col("customer_segment")
    attention = (
        segment.isin(*R.ATTENTION_SEGMENTS)
        | (F.col("performance_status") == R.SLOW_MOVER)
        | (F.col("profitability_status") == R.UNPROFITABLE)
    )
    high_value = (F.col("order_value_category") == R.HIGH_VALUE) & segment.isin(
        *R.VALUABLE_SEGMENTS
    )
    return {
        "needs_attention": F.coalesce(attention, F.lit(False)),
        "high_value_transaction": F.coalesce(high_value, F.lit(False)),
    }
