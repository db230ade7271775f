"""The layered refresh: raw tables to bronze, silver, gold and views.

Each layer reads only the stored tables of the layer below, so a stopped
run can simply be started again: every table is replaced whole, and the
same inputs give the same outputs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model, session
from salesmart.operators import cleanse, marts, quality, views
from salesmart.operators.unify import clean_dimensions, fact_lines, join_dimensions
from salesmart.operators.together import PART, CustomerParts, customer_parts
from salesmart.plans import enrich
from salesmart.rules import DEFAULT_RULES, Rules
from salesmart.sources import catalog
from salesmart.sources.tables import SalesTables


@dataclass(frozen=True)
class Layers:
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"


#: Beside the three layers: the quality reports, and the rows behind the reporting views.
QUALITY_LAYER, REPORTING_LAYER = "quality", "reporting"
UNIFIED_TABLE = "fact_sales_unified"
ENRICHED_TABLE = "fact_sales_enriched"
MART_TABLES = ("customer_summary", "product_performance_summary", "monthly_sales_summary",
               "regional_performance_summary")
VIEW_NAMES = ("vw_product_performance", "vw_customer_behavior", "vw_daily_analytics",
              "vw_region_analytics", "vw_customer_product_breakdown")


def land_bronze(tables: SalesTables, layers: Layers = Layers()) -> dict[str, DataFrame]:
    """Store the raw tables unchanged as bronze tables."""
    return catalog.write_tables(tables.by_name(), layers.bronze)


def bronze_tables(spark: SparkSession, layers: Layers = Layers()) -> SalesTables:
    return SalesTables.from_mapping(
        {name: catalog.read_table(spark, layers.bronze, name) for name in model.RAW_TABLES}
    )


def run_quality_checks(raw: SalesTables, dedup: DataFrame, layer: str = QUALITY_LAYER) -> dict[str, bool]:
    """Store the duplicate report, NULL profile, orphan and range reports; warn on failures.

    The verdict is reported as warnings and never stops the run.
    """
    checked = raw.by_name()
    checked[model.FACT] = dedup
    stored = catalog.write_tables({
        "orphan_report": quality.orphan_report(checked),
        "range_report": quality.range_report(dedup),
        "duplicate_report": quality.duplicate_report(raw.by_name(), deduplicated={model.FACT: dedup}),
        "null_profile": quality.null_profiles(checked),
    }, layer)
    return quality.warn_on_failures(quality.quality_verdict(stored["orphan_report"], stored["range_report"]))


def _write_lines(lines: DataFrame, layer: str, name: str) -> DataFrame:
    """Store order lines with those of a customer together; their part is in the frame returned, not in the table."""
    return catalog.write_table(lines, layer, name, together=("customer_key", PART), hidden=(PART,))


def _stored_dedup(fact: DataFrame, parts: CustomerParts) -> DataFrame:
    """The deduplicated sales rows, dealt by `parts` and stored once for all that read them."""
    return session.materialize(cleanse.deduplicate_dealt_sales(fact, parts), "dedup", ("CustomerKey", PART))


def refresh_unified(raw: SalesTables, layers: Layers = Layers()) -> DataFrame:
    """Check, deduplicate, clean and join the raw tables; store the unified lines
    and the six cleaned dimensions, and return the stored unified lines with their part."""
    with session.temporary_results(raw.fact.sparkSession):
        parts = customer_parts(raw.fact)
        return _unify(raw, _stored_dedup(raw.fact, parts), parts, layers)


def _unify(raw: SalesTables, dedup: DataFrame, parts: CustomerParts, layers: Layers) -> DataFrame:
    run_quality_checks(raw, dedup.drop(PART))
    dims = clean_dimensions(raw)
    frames = {model.CLEAN_DIMENSION_NAMES[raw_name]: frame for raw_name, frame in dims.by_name().items()}
    catalog.write_tables(frames, layers.silver)
    return _write_lines(join_dimensions(dedup, dims, parts), layers.silver, UNIFIED_TABLE)


def refresh_enriched(unified: DataFrame, layers: Layers = Layers(), rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store the enriched lines built from the unified lines that `refresh_unified` returns."""
    with session.temporary_results(unified.sparkSession):
        lines = enrich.enrich_lines(unified, rules, columns=(*enrich.ENRICHED_COLUMNS, PART))
        return _write_lines(lines, layers.silver, ENRICHED_TABLE)


def refresh_silver(spark: SparkSession, layers: Layers = Layers(), rules: Rules = DEFAULT_RULES) -> dict:
    """The silver layer from bronze: unified lines, enriched lines and clean dimensions."""
    unified = refresh_unified(bronze_tables(spark, layers), layers)
    stored = {name: catalog.read_table(spark, layers.silver, name) for name in model.CLEAN_DIMENSION_NAMES.values()}
    stored[UNIFIED_TABLE] = unified
    stored[ENRICHED_TABLE] = refresh_enriched(unified, layers, rules)
    return stored


def build_marts(enriched: DataFrame, layer: str = "gold") -> dict[str, DataFrame]:
    """Store the four gold marts built from the enriched lines."""
    return catalog.write_tables({
        "customer_summary": marts.customer_summary(enriched),
        "product_performance_summary": marts.product_summary(enriched),
        "monthly_sales_summary": marts.monthly_sales_summary(enriched),
        "regional_performance_summary": marts.regional_summary(enriched),
    }, layer)


def view_frames(enriched: DataFrame, product_summary: DataFrame, customer_summary: DataFrame) -> dict[str, DataFrame]:
    """The five reporting views over the enriched lines and the summaries."""
    return {
        "vw_product_performance": views.vw_product_performance(product_summary),
        "vw_customer_behavior": views.vw_customer_behavior(customer_summary, views.customer_geography(enriched)),
        "vw_daily_analytics": views.vw_daily_analytics(enriched),
        "vw_region_analytics": views.vw_region_analytics(enriched),
        "vw_customer_product_breakdown": views.vw_customer_product_breakdown(enriched),
    }


def refresh_views(enriched: DataFrame, product_summary: DataFrame, customer_summary: DataFrame) -> None:
    """Give the published views new rows; the views themselves stay as they are."""
    with session.temporary_results(enriched.sparkSession):
        catalog.refresh_view_rows(view_frames(enriched, product_summary, customer_summary), REPORTING_LAYER)


def publish_views(enriched: DataFrame, product_summary: DataFrame, customer_summary: DataFrame) -> DataFrame:
    """Create or replace the five views in the catalog and count the rows each returns."""
    spark = enriched.sparkSession
    with session.temporary_results(spark):
        published = catalog.publish_views(view_frames(enriched, product_summary, customer_summary), REPORTING_LAYER)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("view_name"), "row_count")
        for name in published
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def stored_tables(layers: Layers = Layers()) -> list[tuple[str, str, str]]:
    """(kind of layer, database, table) of the 19 stored tables."""
    return ([("bronze", layers.bronze, n) for n in model.RAW_TABLES]
            + [("silver", layers.silver, n) for n in (UNIFIED_TABLE, ENRICHED_TABLE, *model.CLEAN_DIMENSION_NAMES.values())]
            + [("gold", layers.gold, n) for n in MART_TABLES])


def layered_refresh(tables: SalesTables, layers: Layers = Layers(), rules: Rules = DEFAULT_RULES, publish: bool = True) -> DataFrame:
    """Run every layer in order and report (layer, name, row_count) of all 24 outputs.

    Without `publish`, views published earlier get their new rows but are not
    defined again, and the report leaves them out.
    """
    spark = tables.fact.sparkSession
    land_bronze(tables, layers)
    silver = refresh_silver(spark, layers, rules)
    gold = build_marts(silver[ENRICHED_TABLE], layers.gold)
    sources = silver[ENRICHED_TABLE], gold["product_performance_summary"], gold["customer_summary"]
    stored = stored_tables(layers)
    counts = catalog.table_row_counts(spark, [(database, name) for _, database, name in stored])
    kinds = {database: kind for kind, database, _ in stored}
    labelled = counts.withColumn("layer", F.create_map(*[F.lit(x) for kv in kinds.items() for x in kv])[F.col("layer")])
    if not publish:
        refresh_views(*sources)
        return labelled
    return labelled.unionByName(publish_views(*sources).select(F.lit("views").alias("layer"), F.col("view_name").alias("name"), "row_count"))


#: Revenue and profit columns of the gold marts.
MART_TOTALS = {
    "customer_summary": ("lifetime_revenue", "lifetime_profit"), "product_performance_summary": ("total_revenue", "total_profit"),
    "monthly_sales_summary": ("monthly_revenue", "monthly_profit"), "regional_performance_summary": ("regional_revenue", "regional_profit"),
}


def revenue_reconciliation(tables: SalesTables, layers: Layers = Layers(), rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build all layers and follow rows, revenue and profit from the raw sales to the marts.

    Each total is read from the stored table, two columns of it, and not observed while
    the table is written: a task repeated after a lost executor would count twice.
    """
    parts = customer_parts(tables.fact)
    dedup = _stored_dedup(tables.fact, parts)
    unified = _unify(tables, dedup, parts, layers)
    enriched = refresh_enriched(unified, layers, rules)
    stored = build_marts(enriched, layers.gold)
    lines = ("total_sales", "gross_profit")
    stages = [("raw", fact_lines(tables.fact), lines, None), ("deduplicated", fact_lines(dedup), lines, "raw"), ("unified", unified, lines, "deduplicated"),
              ("enriched", enriched, lines, "unified"), *((name, stored[name], columns, "enriched") for name, columns in MART_TOTALS.items())]
    totals = reduce(DataFrame.unionByName, (frame.agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(revenue).cast("decimal(38,2)").alias("revenue"), F.sum(profit).cast("decimal(38,2)").alias("profit"),
    ).select(F.lit(name).alias("stage"), "row_count", "revenue", "profit", F.lit(source).cast("string").alias("source")) for name, frame, (revenue, profit), source in stages))
    totals = session.materialize(totals, "stage-totals")
    sources = totals.select(F.col("stage").alias("source"), F.col("revenue").alias("before"))
    return totals.join(sources, "source", "left").select("stage", "row_count", "revenue", "profit", (F.col("revenue") - F.col("before")).cast("decimal(38,2)").alias("revenue_change"))
