"""Enriched lines with a few columns hold the same rows as a selection from all of them."""

from collections import Counter
from dataclasses import replace

import pytest

from salesmart.operators import unify
from salesmart.plans import enrich
from salesmart.session import materialize
from tests.salesdata import golden


@pytest.fixture(scope="module")
def lines(spark):
    tables = golden(spark)
    # Product 10 has a second name, so its lines appear twice for each of the two.
    second = tables.product.filter("ProductKey = 10").selectExpr(
        "ProductKey", "ProductSubcategoryKey", "'Tandem' as Product_Name", "Color", "StandardCost", "ListPrice")
    unified = materialize(unify.unify_lines(replace(tables, product=tables.product.unionByName(second))), "unified")
    return unified, materialize(enrich.enrich_lines(unified), "enriched")


@pytest.mark.parametrize("columns", [
    ("total_sales",), ("markup_pct", "season", "is_weekend"), ("price_tier", "is_bulk_order"), ("rfm_score", "city"),
    ("abc_classification", "revenue_contribution_pct"), ("needs_attention",), ("high_value_transaction", "product_name"),
])
def test_fewer_columns_same_rows(lines, columns):
    unified, enriched = lines
    stored = unified.select(*enrich.unified_columns_behind(columns))
    assert len(stored.columns) < len(unified.columns)
    found = enrich.enrich_lines(stored, columns=columns)
    assert found.columns == list(columns)
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, enriched.select(*columns).collect()))
    assert enriched.filter("product_key = 10").count() == 4
