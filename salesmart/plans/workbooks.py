"""Unified sales lines of many workbooks in one run, each workbook a source of its own.

A key is valid within its workbook only.  Every key is therefore paired with the
workbook's path, and then the operators for a single source do the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators import cleanse
from salesmart.operators.unify import MONEY, clean_dimensions, join_dimensions
from salesmart.session import materialize
from salesmart.sources import catalog, workbook
from salesmart.sources.tables import SalesTables

LINE_KEYS = ("order_date_key", "customer_key", "geography_key", "product_key")


def _with_own_keys(table: str, rows: DataFrame) -> DataFrame:
    """Pair all keys of a raw table with the path, so that they match and repeat within one workbook only.

    A dimension's missing key becomes null and matches nothing; a missing reference to one keeps its path.
    """
    keys = [c for c in rows.columns if c.endswith("Key") and c != "FullDateAlternateKey"]

    def paired(key: str) -> Column:
        pair = F.struct(F.col("path").alias("path"), F.col(key).alias("key"))
        return F.when(F.col(key).isNotNull(), pair) if key == model.DIMENSION_KEYS.get(table) else pair

    return rows.withColumns({key: paired(key) for key in keys}).drop("path")


def _orphan_paths(tables: dict[str, DataFrame]) -> DataFrame:
    """Workbooks with a reference that has no target."""
    found = None
    for _, child, child_key, parent, parent_key in model.FOREIGN_KEYS:
        values = tables[child].select(F.col(child_key).alias("value")).distinct()
        targets = tables[parent].select(F.col(parent_key).alias("target")).where("target is not null").distinct()
        orphans = values.join(targets, values.value == targets.target, "left_anti").select("value.path")
        found = orphans if found is None else found.unionByName(orphans)
    return found.distinct()


def unify_workbooks(files: DataFrame, layer: str = "workbooks", name: str = "unified_lines") -> DataFrame:
    """Store the unified lines of all workbooks with their path, and report on every workbook.

    `files` has one row (path, content) for each workbook.  Returns (path, fact_rows,
    unified_lines, total_revenue, total_profit, referential_integrity_ok, ranges_ok).  A
    workbook that fails a check is kept.
    """
    decoded = materialize(workbook.decode_workbooks(files), "decoded-workbooks")
    raw = workbook.sales_tables(decoded)
    tables = {table: _with_own_keys(table, rows) for table, rows in raw.items()}
    tables[model.FACT] = materialize(cleanse.deduplicate_sales(tables[model.FACT]), "workbook-lines")
    fact = tables[model.FACT]

    lines = join_dimensions(fact, clean_dimensions(SalesTables.from_mapping(tables)))
    stored = catalog.write_table(lines.select(F.col("order_date_key.path").alias("path"), *(F.col(f"{c}.key").alias(c) if c in LINE_KEYS else c for c in lines.columns)), layer, name)

    facts = raw[model.FACT].groupBy("path").agg(F.count(F.lit(1)).alias("fact_rows"))
    sums = stored.groupBy("path").agg(F.count(F.lit(1)).alias("unified_lines"), F.sum("total_sales").cast(MONEY).alias("total_revenue"),
                                      F.sum("gross_profit").cast(MONEY).alias("total_profit"))
    orphans = _orphan_paths(tables).withColumn("orphans", F.lit(True))
    negative = fact.groupBy(F.col("OrderDateKey.path").alias("path")).agg(*(F.count_if(F.col(c) < 0).alias(check) for check, c in model.NON_NEGATIVE))
    below_zero = sum(F.coalesce(check, F.lit(0)) for check, _ in model.NON_NEGATIVE)
    report = files.select("path").distinct()
    for part in (facts, sums, orphans, negative):
        report = report.join(part, "path", "left")
    return report.select("path", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"), F.coalesce("unified_lines", F.lit(0)).alias("unified_lines"),
                         "total_revenue", "total_profit", F.col("orphans").isNull().alias("referential_integrity_ok"), (below_zero == 0).alias("ranges_ok"))
