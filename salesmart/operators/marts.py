"""Gold summary marts over the enriched lines.

Each mart is one grouped aggregate, combined map-side, so a customer or product
holding a large share of all lines is spread over many tasks before its final
row is formed.  Different customers are counted apart from the sums: together,
the sums would be shuffled once for each customer of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import exact_mean, pct_r2
from salesmart.operators.together import count_customers, for_each_customer, with_counts

MONEY = "decimal(38,2)"

CUSTOMER_GRAIN = ("customer_key", "customer_name", "customer_gender", "customer_marital_status",
                  "customer_segment")
PRODUCT_GRAIN = ("product_key", "product_name", "product_category", "product_subcategory",
                 "product_color", "abc_classification", "performance_status")
MONTH_GRAIN = ("order_year", "order_month", "month_num", "quarter", "season", "product_category")
REGION_GRAIN = ("country", "region", "city", "product_category")


def _money_sum(c: str):
    return F.sum(c).cast(MONEY)


def _customer_sums(lines: DataFrame, *further: str) -> DataFrame:
    return lines.groupBy(*CUSTOMER_GRAIN, *further).agg(
        F.count("order_number").alias("total_orders"),
        _money_sum("total_sales").alias("lifetime_revenue"),
        _money_sum("gross_profit").alias("lifetime_profit"),
        exact_mean("total_sales").alias("avg_order_value"),
        exact_mean("profit_margin_pct").alias("avg_profit_margin"),
        F.sum("order_quantity").alias("total_items_purchased"),
        F.max("order_date").alias("last_purchase_date"),
        F.min("order_date").alias("first_purchase_date"),
        # A set of a few categories; a distinct count would shuffle all sums once for each of them.
        F.size(F.collect_set("product_category")).cast("long").alias("product_categories_purchased"),
        F.count_if("high_value_transaction").alias("high_value_orders"),
    )


def customer_summary(lines: DataFrame) -> DataFrame:
    return for_each_customer(lines, _customer_sums).withColumn(
        "customer_tenure_days", F.datediff("last_purchase_date", "first_purchase_date")
    )


def product_summary(lines: DataFrame) -> DataFrame:
    sums = lines.groupBy(*PRODUCT_GRAIN).agg(
        _money_sum("total_sales").alias("total_revenue"),
        _money_sum("gross_profit").alias("total_profit"),
        exact_mean("profit_margin_pct").alias("avg_profit_margin"),
        F.sum("order_quantity").alias("units_sold"),
        F.count("order_number").alias("number_of_orders"),
        exact_mean("list_price").alias("avg_selling_price"),
        F.max("order_date").alias("last_sale_date"),
    )
    return with_counts(sums, PRODUCT_GRAIN, count_customers(lines, *PRODUCT_GRAIN)).select(
        *PRODUCT_GRAIN, "total_revenue", "total_profit", "avg_profit_margin", "units_sold", "number_of_orders",
        "unique_customers", "avg_selling_price", "last_sale_date")


def _summary(lines: DataFrame, grain: tuple[str, ...], prefix: str) -> DataFrame:
    sums = lines.groupBy(*grain).agg(
        _money_sum("total_sales").alias(f"{prefix}_revenue"),
        _money_sum("gross_profit").alias(f"{prefix}_profit"),
        exact_mean("profit_margin_pct").alias("avg_profit_margin"),
        F.sum("order_quantity").alias("units_sold"),
        F.count("order_number").alias("total_orders"),
        exact_mean("total_sales").alias("avg_order_value"),
    )
    return with_counts(sums, grain, count_customers(lines, *grain)).select(
        *grain, f"{prefix}_revenue", f"{prefix}_profit", "avg_profit_margin", "units_sold", "total_orders",
        "unique_customers", "avg_order_value")


def with_previous(df: DataFrame, partition: list[str], order: list, value: str,
                  previous: str, growth: str) -> DataFrame:
    """Previous row's value within the partition, and the r2 growth percentage.

    Used on aggregated periods (months or years per category), whose count
    is bounded by the calendar, so each window partition stays small.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    with_prev = df.withColumn(previous, F.lag(value, 1).over(w))
    return with_prev.withColumn(
        growth, pct_r2(F.col(value) - F.col(previous), F.col(previous))
    )


def monthly_sales_summary(lines: DataFrame) -> DataFrame:
    monthly = _summary(lines, MONTH_GRAIN, "monthly")
    order = [F.col("order_year").asc_nulls_first(), F.col("month_num").asc_nulls_first(),
             F.col("order_month").asc_nulls_first(), F.col("quarter").asc_nulls_first(),
             F.col("season").asc_nulls_first()]
    return with_previous(monthly, ["product_category"], order, "monthly_revenue",
                         "previous_month_revenue", "mom_growth_pct")


def regional_summary(lines: DataFrame) -> DataFrame:
    return _summary(lines, REGION_GRAIN, "regional")
