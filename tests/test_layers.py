"""The layered refresh: 24 outputs, identical after a rerun or a stopped run."""

import os

from pyspark.sql import functions as F

from salesmart.plans import layers, duckdb_sql
from salesmart.sources import catalog
from salesmart.sources.tables import read_sales_tables
from tests.sql_compare import compare


def _counts(df):
    return sorted((r.layer, r.name, r.row_count) for r in df.collect())


def test_refresh_rerun_and_restart(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    tables = read_sales_tables(spark, source)
    first = _counts(layers.layered_refresh(tables))
    assert len(first) == 24
    raw = {n: df.count() for n, df in tables.by_name().items()}
    assert {(n, c) for layer, n, c in first if layer == "bronze"} == set(raw.items())
    # A stop half way through the silver layer leaves a partial table behind.
    unified = catalog.read_table(spark, "silver", layers.UNIFIED_TABLE)
    catalog.write_table(unified.limit(5).withColumn("extra", F.lit(1)), "silver", layers.UNIFIED_TABLE)
    assert _counts(layers.layered_refresh(tables)) == first
    stored = catalog.read_table(spark, "silver", layers.UNIFIED_TABLE)
    assert not compare(stored, source, duckdb_sql.UNIFY_SALES)
    assert _counts(layers.layered_refresh(tables)) == first


def test_reconciliation_shows_where_revenue_changes(spark):
    from dataclasses import replace

    from pyspark.sql import functions as F

    from salesmart.plans import layers
    from tests.salesdata import golden
    tables = golden(spark)
    found = {r.stage: r for r in layers.revenue_reconciliation(tables).collect()}
    assert len(found) == 8 and found["raw"].revenue_change is None
    # The repeated line is worth 5000; nothing changes after it is gone.
    assert found["deduplicated"].revenue_change == -5000
    assert all(r.revenue_change == 0 for stage, r in found.items() if stage not in ("raw", "deduplicated"))
    doubled = replace(tables, customer=tables.customer.unionByName(tables.customer.filter(F.col("CustomerKey") == 3)))
    found = {r.stage: r for r in layers.revenue_reconciliation(doubled).collect()}
    assert found["unified"].revenue_change == 300 and found["unified"].row_count == 5
