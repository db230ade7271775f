"""From unified lines to enriched lines.

Customer and product figures are aggregates of the same lines, joined back
to them.  Callers materialise the unified lines first (a checkpoint or a
stored table) so that the three consumers read them once each instead of
re-running deduplication and the dimension joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import customers, features, products
from salesmart.operators.together import PART
from salesmart.operators.unify import UNIFIED_COLUMNS
from salesmart.rules import DEFAULT_RULES, Rules
from salesmart import session

LINE_FEATURES = (
    "profit_margin_pct", "markup_pct", "order_value_category", "profitability_status",
    "price_tier", "is_bulk_order", "quarter", "month_num", "day_of_week", "is_weekend", "season",
)
CUSTOMER_FIGURES = (
    "total_orders", "lifetime_value", "avg_order_value", "days_since_last_purchase",
    "customer_tenure_days", "rfm_score", "customer_segment",
)
PRODUCT_FIGURES = ("abc_classification", "performance_status", "revenue_contribution_pct")
FLAGS = ("needs_attention", "high_value_transaction")
ENRICHED_COLUMNS = UNIFIED_COLUMNS + LINE_FEATURES + CUSTOMER_FIGURES + PRODUCT_FIGURES + FLAGS

#: The columns that each added column is worked out from.
MADE_OF = {
    "profit_margin_pct": ("total_sales", "gross_profit"),
    "markup_pct": ("total_sales", "total_cost"),
    "order_value_category": ("total_sales",),
    "profitability_status": ("profit_margin_pct",),
    "price_tier": ("list_price",),
    "is_bulk_order": ("order_quantity",),
    **dict.fromkeys(("quarter", "month_num", "day_of_week", "is_weekend"), ("order_date",)),
    "season": ("month_num",),
    **dict.fromkeys(CUSTOMER_FIGURES, ("customer_key", "order_number", "order_date", "order_quantity", "total_sales")),
    **dict.fromkeys(PRODUCT_FIGURES, ("order_number", "order_quantity", "total_sales", "gross_profit")),
    "needs_attention": ("customer_segment", "performance_status", "profitability_status"),
    "high_value_transaction": ("customer_segment", "order_value_category"),
}


def columns_behind(columns: Iterable[str]) -> set[str]:
    """`columns` and all that they are worked out from, directly or through other columns."""
    found, waiting = set(), list(columns)
    while waiting:
        column = waiting.pop()
        if column not in found:
            found.add(column)
            waiting.extend(MADE_OF.get(column, ()))
    return found


def unified_columns_behind(columns: Iterable[str]) -> list[str]:
    """The columns of the unified lines that enriched lines with `columns` need.

    Those that name a product always belong to them, see `enrich_lines`.
    """
    needed = columns_behind(columns).union(products.PRODUCT_GRAIN)
    return [c for c in UNIFIED_COLUMNS if c in needed]


def materialize(df: DataFrame, label: str = "lines") -> DataFrame:
    """Write `df` once to the session's checkpoint folder and read it from there."""
    return session.materialize(df, label, ("customer_key", PART) if PART in df.columns else ())


def lines_with_margin(lines: DataFrame) -> DataFrame:
    return lines.withColumn("profit_margin_pct", features.profitability_columns()["profit_margin_pct"])


def scored_customers(
    unified: DataFrame, r: Rules = DEFAULT_RULES, as_of: dt.date | None = None
) -> DataFrame:
    return customers.score_customers(customers.customer_metrics(unified, as_of), r)


def classified_products(unified: DataFrame, r: Rules = DEFAULT_RULES) -> DataFrame:
    return products.classify_products(products.product_metrics(lines_with_margin(unified)), r)


def enrich_lines(
    unified: DataFrame, r: Rules = DEFAULT_RULES, as_of: dt.date | None = None,
    columns: Iterable[str] = ENRICHED_COLUMNS,
) -> DataFrame:
    """Unified lines plus line features, customer figures, product figures and flags.

    Only what `columns` need is worked out.  A line whose product_key carries
    several names appears once for each of them, whichever columns are wanted.
    """
    columns = list(dict.fromkeys(columns))
    needed = columns_behind(columns)
    lines = features.with_line_features(unified, r, needed)
    if needed.intersection(CUSTOMER_FIGURES):
        lines = customers.attach_customer_metrics(lines, scored_customers(unified, r, as_of))
    if needed.intersection(PRODUCT_FIGURES):
        lines = products.attach_product_metrics(lines, classified_products(unified, r))
    else:
        lines = products.repeat_for_names(lines, unified)
    flags = {name: flag for name, flag in features.business_flags().items() if name in needed}
    return (lines.withColumns(flags) if flags else lines).select(*columns)
