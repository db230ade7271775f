"""Customer lifetime metrics, RFM scores and segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import rules as R
from salesmart.functions import exact_mean, first_match
from salesmart.operators.together import PART
from salesmart.rules import DEFAULT_RULES, Rules
from salesmart.session import materialize

CUSTOMER_METRIC_COLUMNS = (
    "customer_key", "total_orders", "lifetime_value", "total_items_purchased",
    "avg_order_value", "first_purchase_date", "last_purchase_date",
    "days_since_last_purchase", "customer_tenure_days",
)


def latest_order_date(lines: DataFrame) -> dt.date | None:
    """The latest non-NULL order_date of all lines (a single collected value)."""
    return lines.agg(F.max("order_date")).first()[0]


def customer_metrics(lines: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row per customer_key (NULL key is one row).

    total_orders counts lines with an order number (lines, not distinct
    orders).  Recency is measured up to `as_of`, by default the latest order
    date of all lines.  Partial aggregation keeps a customer that holds a
    large share of all lines from overloading one task.
    """
    agg = lines.groupBy("customer_key").agg(
        F.count("order_number").alias("total_orders"),
        F.sum("total_sales").cast("decimal(38,2)").alias("lifetime_value"),
        F.sum("order_quantity").alias("total_items_purchased"),
        exact_mean("total_sales").alias("avg_order_value"),
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"),
    )
    if as_of is None:
        # The customers hold the latest date too, so the lines are read only once.
        agg = materialize(agg, "customers")
        as_of = agg.agg(F.max("last_purchase_date")).first()[0]
    as_of_col = F.lit(as_of).cast("date")
    return agg.withColumns(
        {
            "days_since_last_purchase": F.datediff(as_of_col, F.col("last_purchase_date")),
            "customer_tenure_days": F.datediff(
                F.col("last_purchase_date"), F.col("first_purchase_date")
            ),
        }
    ).select(*CUSTOMER_METRIC_COLUMNS)


def _score_at_most(value: Column, cutoffs: tuple) -> Column:
    return F.coalesce(
        F.when(value <= cutoffs[0], 5)
        .when(value <= cutoffs[1], 4)
        .when(value <= cutoffs[2], 3)
        .when(value <= cutoffs[3], 2),
        F.lit(1),
    )


def _score_at_least(value: Column, cutoffs: tuple) -> Column:
    return F.coalesce(
        F.when(value >= cutoffs[0], 5)
        .when(value >= cutoffs[1], 4)
        .when(value >= cutoffs[2], 3)
        .when(value >= cutoffs[3], 2),
        F.lit(1),
    )


def rfm_score_columns(r: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Recency, frequency and monetary scores 1-5 from fixed cut-offs, and their sum."""
    recency = _score_at_most(F.col("days_since_last_purchase"), r.recency_days)
    frequency = _score_at_least(F.col("total_orders"), r.frequency_lines)
    monetary = _score_at_least(F.col("lifetime_value"), r.monetary_value)
    return {
        "recency_score": recency.cast("int"),
        "frequency_score": frequency.cast("int"),
        "monetary_score": monetary.cast("int"),
        "rfm_score": (recency + frequency + monetary).cast("int"),
    }


def segment_expr(
    recency: Column | None = None,
    frequency: Column | None = None,
    monetary: Column | None = None,
    total: Column | None = None,
) -> Column:
    """The nine RFM segments; the first matching rule wins."""
    rs = F.col("recency_score") if recency is None else recency
    fs = F.col("frequency_score") if frequency is None else frequency
    ms = F.col("monetary_score") if monetary is None else monetary
    s = F.col("rfm_score") if total is None else total
    return first_match(
        [
            (s >= 13, R.CHAMPIONS),
            ((s >= 10) & (rs >= 4), R.LOYAL_CUSTOMERS),
            (s >= 10, R.AT_RISK),
            ((s >= 7) & (ms >= 4), R.BIG_SPENDERS),
            (s >= 7, R.POTENTIAL_LOYALISTS),
            ((rs >= 4) & (fs <= 2), R.NEW_CUSTOMERS),
            ((rs <= 2) & (fs >= 3), R.HIBERNATING),
            (rs <= 2, R.LOST_CUSTOMERS),
        ],
        R.OCCASIONAL_BUYERS,
    )


def score_customers(metrics: DataFrame, r: Rules = DEFAULT_RULES) -> DataFrame:
    """Customer metrics plus RFM scores and segment."""
    return metrics.withColumns(rfm_score_columns(r)).withColumn("customer_segment", segment_expr())


def rfm_scores(metrics: DataFrame, r: Rules = DEFAULT_RULES) -> DataFrame:
    return metrics.withColumns(rfm_score_columns(r)).select(
        "customer_key", "recency_score", "frequency_score", "monetary_score", "rfm_score"
    )


def customer_segments(metrics: DataFrame, r: Rules = DEFAULT_RULES) -> DataFrame:
    return score_customers(metrics, r).select("customer_key", "rfm_score", "customer_segment")


def attach_customer_metrics(lines: DataFrame, scored: DataFrame) -> DataFrame:
    """Left-join each line to its customer's figures; a NULL key matches nothing.

    Lines stored by customer and part are joined where they lie.
    """
    figures = scored.select(
        F.col("customer_key").alias("_ck"),
        "total_orders", "lifetime_value", "avg_order_value",
        "days_since_last_purchase", "customer_tenure_days", "rfm_score", "customer_segment",
    )
    if PART not in lines.columns:
        return lines.join(figures, lines.customer_key == figures._ck, "left").drop("_ck")
    parts = lines.select(F.col("customer_key").alias("_ck"), F.col(PART).alias("_part")).distinct()
    figures = parts.join(figures, "_ck")
    return lines.join(figures, (lines.customer_key == figures._ck) & (lines[PART] == figures._part), "left").drop("_ck", "_part")
