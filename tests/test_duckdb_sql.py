"""Every job with a DuckDB statement returns exactly the rows DuckDB computes."""

import os

import pytest

from salesmart.plans import jobs, duckdb_sql
from tests.sql_compare import compare

JOBS_WITH_SQL = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name))
    and isinstance(getattr(duckdb_sql, name.upper(), None), str)
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_small(spark, data_dir, name):
    source = os.path.join(data_dir, "sf0.001")
    problems = compare(getattr(jobs, name)(spark, source), source, getattr(duckdb_sql, name.upper()))
    assert not problems, problems


ODD_SET = ("deduplicate_sales", "unify_sales", "enrich_sales", "null_profile", "orphan_report",
           "orphan_key_values", "duplicate_report", "duplicate_dimension_keys", "invalid_sales_lines",
           "vw_customer_product_breakdown", "vw_region_analytics", "monthly_sales_summary",
           "revenue_pareto", "segment_migration", "revenue_change_drivers", "price_elasticity_by_category",
           "headline_kpis", "category_performance", "customer_summary", "product_summary", "business_flags",
           "sales_cube", "customer_month_history", "quarantine_table_refresh")


@pytest.mark.parametrize("name", ODD_SET)
def test_matches_sql_on_odd_rows(spark, data_dir, name):
    source = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(source):
        source = os.path.join(data_dir, "odd")
    if not os.path.isdir(source):
        pytest.skip("no table copy with odd rows next to the scale folders")
    problems = compare(getattr(jobs, name)(spark, source), source, getattr(duckdb_sql, name.upper()))
    assert not problems, problems
