"""Jobs over a folder of raw sales tables: each takes (spark, source_dir).

`source_dir` holds `<table>.parquet` for the seven raw tables.  Each job
returns a DataFrame; jobs that need an intermediate result more than once
checkpoint it to the session's checkpoint folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators import (
    approx, cleanse, cube, models, customers, features, history, insights, lifetime, marts, pricing, products, quality, recommend, reports, trends, unify, views,
)
from salesmart.operators.together import PART
from salesmart.plans import enrich, layers, upkeep, workbooks
from salesmart.sources import catalog, workbook
from salesmart.streaming import sales_stream, workbook_stream
from salesmart.rules import DEFAULT_RULES
from salesmart.session import temporary_results
from salesmart.sources.tables import read_sales_tables

LINE_KEY = ("product_key", "order_date_key", "customer_key", "order_number")


def _dedup_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.deduplicate_sales(read_sales_tables(spark, source_dir).fact)


def unified_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return unify.unify_lines(read_sales_tables(spark, source_dir))


def stored_unified_lines(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """`columns` of the unified lines (all if none are named), materialised once for jobs that read them several times."""
    return enrich.materialize(unified_lines(spark, source_dir).select(*(columns or unify.UNIFIED_COLUMNS)), "unified")


def enriched_lines(spark: SparkSession, source_dir: str, *columns: str, shared: bool = False) -> DataFrame:
    """Enriched lines with `columns` (all if none are named) over materialised unified lines.

    Only the unified columns behind them are stored.  With `shared`, the
    enriched lines are materialised too, for jobs that read them more than
    once; a single consumer reads the plan directly.
    """
    columns = columns or enrich.ENRICHED_COLUMNS
    needed = enrich.unified_columns_behind(columns)
    if "customer_key" in needed:
        dealt = unify.unify_dealt_lines(read_sales_tables(spark, source_dir))
        unified = enrich.materialize(dealt.select(*needed, PART), "unified")
    else:
        unified = stored_unified_lines(spark, source_dir, *needed)
    lines = enrich.enrich_lines(unified, DEFAULT_RULES, columns=columns)
    return enrich.materialize(lines, "enriched") if shared else lines


# What the reports on customers over time read of the unified lines.
CUSTOMER_HISTORY = ("customer_key", "order_number", "order_date", "total_sales")

# Columns of the enriched lines that reports, marts and views read.
MEASURES = ("total_sales", "gross_profit", "profit_margin_pct", "order_quantity", "order_number", "customer_key", PART)
PLACE = ("country", "region", "city")
STATUS = ("customer_key", "product_key", "customer_segment", "performance_status")
SEGMENT_LINES = ("customer_segment", "customer_key", "total_sales", "lifetime_value", "rfm_score")
CUSTOMER_LINES = (*marts.CUSTOMER_GRAIN, *MEASURES, "order_date", "product_category", "high_value_transaction")
PRODUCT_LINES = (*marts.PRODUCT_GRAIN, *MEASURES, "order_date", "list_price")
MONTH_LINES = (*marts.MONTH_GRAIN, *MEASURES)
REGION_LINES = (*marts.REGION_GRAIN, *MEASURES)
DAY_LINES = ("order_date", "day_of_week", "is_weekend", "order_month", "month_num", "quarter", "order_year", "season", *MEASURES)
PAIR_LINES = ("customer_key", "product_key", "customer_name", "customer_segment", "region", "country", "product_name",
              "product_category", "product_subcategory", *MEASURES)


# --- deduplicated fact and per-line features --------------------------------

def deduplicate_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dedup_fact(spark, source_dir)


def fill_missing_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.fill_missing_gender(_dedup_fact(spark, source_dir))


def _fact_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return unify.fact_lines(_dedup_fact(spark, source_dir))


def profitability_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _fact_lines(spark, source_dir).withColumns(features.profitability_columns())
    return lines.select(*LINE_KEY, "total_sales", "total_cost", "gross_profit",
                        "profit_margin_pct", "markup_pct")


def order_value_category(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _fact_lines(spark, source_dir)
    return lines.select(*LINE_KEY, "total_sales",
                        features.order_value_category().alias("order_value_category"))


def profitability_status(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _fact_lines(spark, source_dir).withColumns(features.profitability_columns())
    return lines.select(*LINE_KEY, "profit_margin_pct",
                        features.profitability_status().alias("profitability_status"))


def price_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _fact_lines(spark, source_dir)
    return lines.select(*LINE_KEY, "list_price", features.price_tier().alias("price_tier"))


def bulk_order_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _fact_lines(spark, source_dir)
    return lines.select(*LINE_KEY, "order_quantity",
                        features.bulk_order_flag().alias("is_bulk_order"))


def _dated_fact_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = read_sales_tables(spark, source_dir)
    lines = unify.fact_lines(cleanse.deduplicate_sales(tables.fact))
    return unify.with_order_date(lines, tables.date)


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _dated_fact_lines(spark, source_dir).withColumns(features.calendar_columns())
    return lines.select(*LINE_KEY, "order_date", "quarter", "month_num", "day_of_week",
                        "is_weekend")


def season(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _dated_fact_lines(spark, source_dir).withColumn("month_num", F.month("order_date"))
    return lines.select(*LINE_KEY, "month_num", features.season().alias("season"))


# --- dimensions ------------------------------------------------------------

def standardize_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.standardize_customers(read_sales_tables(spark, source_dir).customer)


def standardize_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.standardize_geography(read_sales_tables(spark, source_dir).region)


def standardize_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.standardize_products(read_sales_tables(spark, source_dir).product)


# --- unified and enriched lines ----------------------------------------------

def unify_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the quality checks, store the cleaned dimensions and the unified lines."""
    return layers.refresh_unified(read_sales_tables(spark, source_dir)).drop(PART)


def enrich_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the enriched lines (the unified lines are stored first)."""
    return layers.refresh_enriched(layers.refresh_unified(read_sales_tables(spark, source_dir))).drop(PART)


# --- customers -------------------------------------------------------------

def customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_metrics(unified_lines(spark, source_dir))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.rfm_scores(customer_metrics(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_segments(customer_metrics(spark, source_dir))


# --- products --------------------------------------------------------------

def product_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_metrics(enrich.lines_with_margin(unified_lines(spark, source_dir)))


def revenue_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.revenue_pareto(product_metrics(spark, source_dir)).select(
        *products.PRODUCT_GRAIN, "total_revenue", "revenue_rank", "cumulative_revenue",
        "revenue_contribution_pct", "cumulative_revenue_pct",
    )


def _classified(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.classify_products(product_metrics(spark, source_dir))


def abc_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    return _classified(spark, source_dir).select(
        *products.PRODUCT_GRAIN, "cumulative_revenue_pct", "abc_classification"
    )


def performance_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _classified(spark, source_dir).select(
        *products.PRODUCT_GRAIN, "abc_classification", "avg_profit_margin_pct", "units_sold",
        "performance_status",
    )


def abc_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.abc_distribution(_classified(spark, source_dir))


def segment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.segment_distribution(customer_segments(spark, source_dir))


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_by(product_metrics(spark, source_dir), "total_revenue", products.PRODUCT_GRAIN)


# --- trends over unified lines -------------------------------------------------

def seasonal_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.seasonal_sales(unified_lines(spark, source_dir))


def yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.yoy_growth(unified_lines(spark, source_dir))


# --- over enriched lines --------------------------------------------------------

def business_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return enriched_lines(
        spark, source_dir, *LINE_KEY, "customer_segment", "performance_status", "profitability_status",
        "order_value_category", "needs_attention", "high_value_transaction",
    )


def customer_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.customer_geography(enriched_lines(spark, source_dir, "customer_key", *PLACE))


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.headline_kpis(enriched_lines(spark, source_dir, "total_sales", "gross_profit", "profit_margin_pct", "customer_key"))


def segment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.segment_performance(enriched_lines(spark, source_dir, *SEGMENT_LINES))


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_performance(enriched_lines(spark, source_dir, "product_category", "total_sales", "gross_profit", "profit_margin_pct", "order_quantity"))


def priority_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.priority_actions(enriched_lines(spark, source_dir, *STATUS, "profitability_status"))


def top_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_opportunities(enriched_lines(spark, source_dir, *STATUS, "high_value_transaction"))


def top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_cities(enriched_lines(spark, source_dir, *PLACE, "total_sales", "order_number"))


def insight_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the one-row report and its three breakdowns as tables of the `insights` layer; return the report."""
    with temporary_results(spark):
        report = reports.insight_report(enriched_lines(
            spark, source_dir, *STATUS, "profitability_status", "high_value_transaction", *SEGMENT_LINES, *REGION_LINES))
        return catalog.write_tables({
            "insight_report": report.summary, "segment_performance": report.segment_performance,
            "category_performance": report.category_performance, "top_cities": report.top_cities,
        }, "insights")["insight_report"]


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.customer_summary(enriched_lines(spark, source_dir, *CUSTOMER_LINES))


def product_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.product_summary(enriched_lines(spark, source_dir, *PRODUCT_LINES))


def monthly_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.monthly_sales_summary(enriched_lines(spark, source_dir, *MONTH_LINES))


def regional_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.regional_summary(enriched_lines(spark, source_dir, *REGION_LINES))


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_by(customer_summary(spark, source_dir), "lifetime_revenue", marts.CUSTOMER_GRAIN)


def top_product_marts_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_by(product_summary(spark, source_dir), "total_revenue", marts.PRODUCT_GRAIN)


def top_regional_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_by(regional_summary(spark, source_dir), "regional_revenue", marts.REGION_GRAIN)


def latest_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.latest_months(monthly_sales_summary(spark, source_dir))


def sample_unified_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sample_rows(unified_lines(spark, source_dir))


def vw_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.vw_product_performance(product_summary(spark, source_dir))


def vw_customer_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = enriched_lines(spark, source_dir, *CUSTOMER_LINES, *PLACE, shared=True)
    return views.vw_customer_behavior(marts.customer_summary(lines), views.customer_geography(lines))


def vw_daily_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.vw_daily_analytics(enriched_lines(spark, source_dir, *DAY_LINES))


def vw_region_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.vw_region_analytics(enriched_lines(spark, source_dir, *PLACE, *MEASURES))


def vw_customer_product_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.vw_customer_product_breakdown(enriched_lines(spark, source_dir, *PAIR_LINES))


def segment_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.segment_category_revenue(enriched_lines(spark, source_dir, "customer_segment", "product_category", "total_sales", "customer_key"))


def abc_segment_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.abc_segment_matrix(enriched_lines(spark, source_dir, "customer_segment", "abc_classification", "total_sales", "customer_key", "product_key"))


def returns_and_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.returns_and_losses(enriched_lines(spark, source_dir, "product_category", "order_quantity", "gross_profit", "total_sales"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.customer_cohort_retention(unified_lines(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals for every level of location, product range and calendar."""
    return cube.sales_cube(enriched_lines(spark, source_dir, *cube.CUBE_LINES, PART))


def customer_month_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value and segment of every customer at each month end, and whether they bought again."""
    return history.customer_month_history(unified_lines(spark, source_dir))


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.segment_migration(stored_unified_lines(spark, source_dir, *CUSTOMER_HISTORY))


# --- data quality ----------------------------------------------------------

def _quality_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Raw dimensions as read, and the fact after deduplication."""
    tables = read_sales_tables(spark, source_dir).by_name()
    tables[model.FACT] = cleanse.deduplicate_sales(tables[model.FACT])
    return tables


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_report(read_sales_tables(spark, source_dir).by_name())


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_profiles(_quality_tables(spark, source_dir))


def orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_report(_quality_tables(spark, source_dir))


def orphan_key_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_key_values(_quality_tables(spark, source_dir))


def range_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.range_report(_dedup_fact(spark, source_dir))


def quality_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = _quality_tables(spark, source_dir)
    return quality.quality_verdict(quality.orphan_report(tables), quality.range_report(tables[model.FACT]))


def duplicate_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = read_sales_tables(spark, source_dir).by_name()
    return quality.duplicate_dimension_keys({t: tables[t] for t in model.DIMENSIONS})


QUARANTINE_LAYER = "quarantine"


def invalid_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the failing lines with their reasons in the quarantine table and return it."""
    tables = read_sales_tables(spark, source_dir)
    failing = quality.invalid_sales_lines(
        cleanse.deduplicate_sales(tables.fact), tables.product, tables.customer, tables.date
    )
    return catalog.write_table(failing, QUARANTINE_LAYER, "invalid_sales_lines")


def quarantine_table_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the quarantine table and count the lines it now holds."""
    return invalid_sales_lines(spark, source_dir).agg(F.count(F.lit(1)).alias("row_count"))


# --- workbooks -----------------------------------------------------------------

WORKBOOK_FILES = "workbook_files.parquet"
LANDING_LAYER = "landing"


def _workbook_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return workbook.read_workbook_files(spark, f"{source_dir.rstrip('/')}/{WORKBOOK_FILES}")


def list_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    return workbook.list_sheets(_workbook_files(spark, source_dir))


def read_fact_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    return workbook.read_fact_sheet(_workbook_files(spark, source_dir))


def sheet_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return workbook.sheet_columns(_workbook_files(spark, source_dir))


def ingest_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every sheet of every workbook as a raw table and count each stored table."""
    tables = workbook.land_workbooks(_workbook_files(spark, source_dir))
    for name, df in tables.items():
        catalog.write_table(df, LANDING_LAYER, name)
    return catalog.table_row_counts(
        spark, [(LANDING_LAYER, name) for name in tables], name_column="table_name"
    ).drop("layer")


def unify_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the unified lines of all workbooks; one report row for each."""
    return workbooks.unify_workbooks(_workbook_files(spark, source_dir))


# --- stored layers -------------------------------------------------------------

def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    with temporary_results(spark):
        stored = layers.build_marts(enriched_lines(
            spark, source_dir, *CUSTOMER_LINES, *PRODUCT_LINES, *MONTH_LINES, *REGION_LINES, shared=True))
    return catalog.table_row_counts(
        spark, [("gold", name) for name in stored], name_column="table_name"
    ).drop("layer")


def publish_views(spark: SparkSession, source_dir: str) -> DataFrame:
    with temporary_results(spark):
        lines = enriched_lines(
            spark, source_dir, *CUSTOMER_LINES, *PRODUCT_LINES, *DAY_LINES, *PAIR_LINES, *PLACE, shared=True)
        return layers.publish_views(lines, marts.product_summary(lines), marts.customer_summary(lines))


def layered_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.layered_refresh(read_sales_tables(spark, source_dir))


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of the 19 stored bronze, silver and gold tables after a complete run."""
    counts = layers.layered_refresh(read_sales_tables(spark, source_dir))
    return counts.where(F.col("layer") != "views").withColumnRenamed("name", "table_name")


def clean_stored_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all layers twice, delete what the second refresh replaced, and count what is left."""
    for _ in range(2):
        with temporary_results(spark):
            layers.layered_refresh(read_sales_tables(spark, source_dir))
    return upkeep.clean_stored_layers(spark)


def refresh_published_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """What another session reads from the published views before and after a refresh of the layers."""
    return upkeep.refresh_published_views(read_sales_tables(spark, source_dir))


def erase_inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all layers, then erase the personal data of customers who stopped buying long ago."""
    with temporary_results(spark):
        layers.layered_refresh(read_sales_tables(spark, source_dir))
    return upkeep.erase_inactive_customers(spark)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, revenue and profit at every stage from the raw sales to the marts."""
    return layers.revenue_reconciliation(read_sales_tables(spark, source_dir))


# --- streams -------------------------------------------------------------------

def _run_fact_stream(spark: SparkSession, source_dir: str):
    dims = read_sales_tables(spark, source_dir)
    state = sales_stream.new_state(spark)
    sales_stream.run_sales_stream(spark, source_dir, dims, state, file_glob=f"{model.FACT}.parquet")
    return state, dims


def stream_deduplicate_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    state, _ = _run_fact_stream(spark, source_dir)
    return sales_stream.deduplicated(spark, state)


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    state, _ = _run_fact_stream(spark, source_dir)
    return sales_stream.daily_revenue(spark, state)


def stream_customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    state, _ = _run_fact_stream(spark, source_dir)
    return sales_stream.customer_state(spark, state)


def stream_quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    state, dims = _run_fact_stream(spark, source_dir)
    return sales_stream.quality_counts(spark, state, dims)


def stream_ingest_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take in the workbook files as a stream; rows per raw table and files taken in."""
    root = workbook_stream.new_root(spark)
    workbook_stream.run_workbook_stream(spark, source_dir, root, file_glob=WORKBOOK_FILES)
    return workbook_stream.ingestion_counts(spark, root)


# --- approximate reports ---------------------------------------------------------

def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_monthly_customers(unified_lines(spark, source_dir))


def approx_product_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_product_reach(_dedup_fact(spark, source_dir))


def approx_line_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_line_value_quantiles(unified_lines(spark, source_dir))


# --- models ----------------------------------------------------------------------

def rfm_kmeans_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.rfm_kmeans_clusters(unified_lines(spark, source_dir))


def churn_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.churn_propensity(stored_unified_lines(spark, source_dir, *CUSTOMER_HISTORY, "product_category"))


def category_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.category_revenue_forecast(unified_lines(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for every customer that they have not bought yet."""
    return recommend.product_recommendations(_dedup_fact(spark, source_dir))


def customer_lifetime_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue to be expected from every customer within a year."""
    return lifetime.customer_lifetime_value_forecast(unified_lines(spark, source_dir))


# --- causes of change ---------------------------------------------------------------

def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.revenue_change_drivers(unified_lines(spark, source_dir))


def price_elasticity_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.price_elasticity_by_category(unified_lines(spark, source_dir))
