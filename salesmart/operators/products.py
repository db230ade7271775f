"""Product metrics, revenue Pareto ranking, ABC classes and performance status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import rules as R
from salesmart.functions import exact_mean, first_match, pct_r2
from salesmart.operators.ranking import ordered_rank
from salesmart.rules import DEFAULT_RULES, Rules
from salesmart.session import broadcast_if_small, materialize

PRODUCT_GRAIN = ("product_key", "product_name", "product_category", "product_subcategory")


def product_metrics(lines: DataFrame) -> DataFrame:
    """One row per (key, name, category, subcategory); NULL is a valid group value.

    Lines must carry profit_margin_pct; the mean margin is the plain mean of
    the rounded line margins.
    """
    return lines.groupBy(*PRODUCT_GRAIN).agg(
        F.sum("total_sales").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("gross_profit").cast("decimal(38,2)").alias("total_profit"),
        F.sum("order_quantity").alias("units_sold"),
        F.count("order_number").alias("number_of_orders"),
        exact_mean("profit_margin_pct").alias("avg_profit_margin_pct"),
    )


def revenue_order(grain: tuple[str, ...], measure: str = "total_revenue") -> list:
    """Descending measure, NULL last, ties by the grain ascending, NULLs last."""
    return [F.col(measure).desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in grain)]


def revenue_pareto(metrics: DataFrame) -> DataFrame:
    """Rank, running revenue and both revenue shares of every product row."""
    ranked = ordered_rank(
        metrics,
        revenue_order(PRODUCT_GRAIN),
        "revenue_rank",
        running=("total_revenue", "cumulative_revenue"),
        total=("total_revenue", "_grand_total"),
    )
    return ranked.withColumns(
        {
            "revenue_contribution_pct": pct_r2("total_revenue", "_grand_total"),
            "cumulative_revenue_pct": pct_r2("cumulative_revenue", "_grand_total"),
        }
    ).drop("_grand_total")


def abc_class(r: Rules = DEFAULT_RULES):
    share = F.col("cumulative_revenue_pct")
    return first_match(
        [(share <= r.abc_a_share, R.CLASS_A), (share <= r.abc_b_share, R.CLASS_B)], R.CLASS_C
    )


def performance_status(r: Rules = DEFAULT_RULES):
    cls, margin, units = F.col("abc_classification"), F.col("avg_profit_margin_pct"), F.col("units_sold")
    return first_match(
        [
            ((cls == R.CLASS_A) & (margin >= r.star_margin), R.STAR_PRODUCT),
            (cls == R.CLASS_A, R.HIGH_VOLUME),
            ((cls == R.CLASS_C) & (units < r.slow_mover_units), R.SLOW_MOVER),
            (margin < r.low_margin, R.LOW_MARGIN),
        ],
        R.STANDARD,
    )


def classify_products(metrics: DataFrame, r: Rules = DEFAULT_RULES) -> DataFrame:
    """Product metrics with Pareto ranking, ABC class and performance status."""
    return (
        revenue_pareto(metrics)
        .withColumn("abc_classification", abc_class(r))
        .withColumn("performance_status", performance_status(r))
    )


def attach_product_metrics(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Left-join each line to its product rows on product_key (several names repeat it)."""
    figures = classified.select(
        F.col("product_key").alias("_pk"),
        "abc_classification", "performance_status", "revenue_contribution_pct",
    )
    figures = broadcast_if_small(figures, classified.count())
    return lines.join(figures, lines.product_key == figures._pk, "left").drop("_pk")


def repeat_for_names(lines: DataFrame, named: DataFrame) -> DataFrame:
    """Each line once for every product row that `attach_product_metrics` would join to it, without the figures."""
    names = materialize(named.select(*PRODUCT_GRAIN).distinct(), "product-names").select(F.col("product_key").alias("_pk"))
    names = broadcast_if_small(names, names.count())
    return lines.join(names, lines.product_key == names._pk, "left").drop("_pk")
