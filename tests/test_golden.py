"""The hand-computed example: four lines, one exact repeat, default rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators import marts, reports
from salesmart.operators.unify import unify_lines
from salesmart.plans import enrich
from tests.salesdata import golden

AS_OF = dt.date(2008, 12, 31)


@pytest.fixture(scope="module")
def enriched(spark):
    unified = unify_lines(golden(spark))
    return enrich.enrich_lines(unified, as_of=AS_OF).cache()


def by_product(enriched):
    return {r.product_key: r for r in enriched.collect()}


def test_repeat_removed_and_line_features(enriched):
    rows = by_product(enriched)
    assert len(enriched.collect()) == 4
    expect = {
        10: (5000, 40.0, 66.67, "High Value", "Highly Profitable", "Premium", False),
        20: (900, 5.0, 5.26, "Low Value", "Low Profit", "Budget", True),
        30: (50, -20.0, -16.67, "Micro Transaction", "Unprofitable", "Budget", False),
        40: (300, 25.0, 33.33, "Low Value", "Profitable", "Mid-Range", False),
    }
    for key, (sales, margin, markup, band, status, tier, bulk) in expect.items():
        r = rows[key]
        assert (float(r.total_sales), r.profit_margin_pct, r.markup_pct, r.order_value_category,
                r.profitability_status, r.price_tier, r.is_bulk_order) == (sales, margin, markup, band, status, tier, bulk)


def test_cleaned_text(enriched):
    rows = by_product(enriched)
    assert rows[10].customer_name == "Ann" and rows[10].customer_gender == "F"
    assert rows[10].product_color == "Silver/black" and rows[20].product_color == "Red"
    assert rows[40].product_color == "Navy Blue" and rows[30].product_subcategory == "Clothes"


def test_segments_and_classes(enriched):
    rows = by_product(enriched)
    assert rows[10].customer_segment == "Loyal Customers" and rows[10].rfm_score == 11
    assert rows[30].customer_segment == "New Customers" and rows[30].rfm_score == 6
    assert rows[40].customer_segment == "Lost Customers" and rows[40].rfm_score == 4
    assert (rows[10].abc_classification, rows[10].performance_status) == ("A - High Value", "Star Product")
    assert (rows[20].abc_classification, rows[20].performance_status) == ("B - Medium Value", "Low Margin")
    assert (rows[40].abc_classification, rows[40].performance_status) == ("C - Low Value", "Slow Mover")
    assert (rows[30].abc_classification, rows[30].performance_status) == ("C - Low Value", "Slow Mover")


def test_flags(enriched):
    rows = by_product(enriched)
    assert [k for k, r in sorted(rows.items()) if r.high_value_transaction] == [10]
    assert [k for k, r in sorted(rows.items()) if r.needs_attention] == [30, 40]


def test_headline_kpis(enriched):
    k = reports.headline_kpis(enriched).first()
    assert (float(k.total_revenue), float(k.total_profit), k.avg_margin, k.total_customers,
            k.total_orders, k.avg_order_value) == (6250.0, 2110.0, 12.5, 3, 4, 1562.5)


def test_revenue_is_conserved_in_every_mart(enriched):
    total = enriched.agg(F.sum("total_sales")).first()[0]
    assert marts.customer_summary(enriched).agg(F.sum("lifetime_revenue")).first()[0] == total
    assert marts.product_summary(enriched).agg(F.sum("total_revenue")).first()[0] == total
    assert marts.monthly_sales_summary(enriched).agg(F.sum("monthly_revenue")).first()[0] == total
    assert marts.regional_summary(enriched).agg(F.sum("regional_revenue")).first()[0] == total
