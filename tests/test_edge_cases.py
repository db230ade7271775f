"""Edge cases of deduplication, joins, classes, growth and labels."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart.operators import cleanse, marts, products, quality, trends
from salesmart.operators.unify import unify_lines
from salesmart.plans import enrich
from tests.salesdata import FACT, d, date_rows, golden, tables


def test_smaller_quantity_survives(spark):
    fact = spark.createDataFrame([(1, 20200101, 1, "X", 9, d(1), d(1), "M"),
                                  (1, 20200101, 1, "X", 4, d(1), d(1), "M"),
                                  (1, 20200101, 1, "X", None, d(1), d(1), "M")], FACT)
    rows = cleanse.deduplicate_sales(fact).collect()
    assert len(rows) == 1 and rows[0].OrderQuantity == 4


def test_null_keys_compare_equal(spark):
    fact = spark.createDataFrame([(None, 20200101, None, None, 2, d(1), d(1), None),
                                  (None, 20200101, None, None, 2, d(1), d(1), None)], FACT)
    assert cleanse.deduplicate_sales(fact).count() == 1


def test_repeated_dimension_key_multiplies_lines(spark):
    t = golden(spark)
    t = t.__class__(**{**t.__dict__, "customer": t.customer.unionByName(
        t.customer.where("CustomerKey = 2").withColumn("CustomerName", F.lit("Bob")))})
    unified = unify_lines(t)
    assert unified.where("customer_key = 2").count() == 2
    report = {r.table_name: r.duplicates for r in quality.duplicate_report(t.by_name()).collect()}
    assert report["dimcustomertable"] == 1 and report["factsalestable"] == 1


def test_single_product_is_class_c(spark):
    metrics = spark.createDataFrame([(1, "P", "C", "S", d(100), d(1), 1, 1, 1.0)],
                                    "product_key long, product_name string, product_category string, "
                                    "product_subcategory string, total_revenue decimal(38,2), "
                                    "total_profit decimal(38,2), units_sold long, number_of_orders long, "
                                    "avg_profit_margin_pct double")
    row = products.classify_products(metrics).first()
    assert row.cumulative_revenue_pct == 100.0 and row.abc_classification == "C - Low Value"


def test_equal_revenues_rank_lower_key_first(spark):
    metrics = spark.createDataFrame([(2, d(50)), (1, d(50)), (3, d(10))],
                                    "product_key long, total_revenue decimal(38,2)")
    metrics = metrics.select("product_key", F.lit("n").alias("product_name"), F.lit("c").alias("product_category"),
                             F.lit("s").alias("product_subcategory"), "total_revenue")
    ranks = {r.product_key: r.revenue_rank for r in products.revenue_pareto(metrics).collect()}
    assert ranks == {1: 1, 2: 2, 3: 3}


def test_growth_skips_gaps_and_zero_base(spark):
    lines = spark.createDataFrame(
        [("c", 2020, d(0)), ("c", 2022, d(10)), ("c", 2023, d(30))],
        "product_category string, order_year int, total_sales decimal(38,2)")
    rows = {r.order_year: r for r in trends.yoy_growth(lines).collect()}
    assert rows[2020].previous_year_sales is None
    assert rows[2022].previous_year_sales == 0 and rows[2022].yoy_growth_pct is None
    assert rows[2023].yoy_growth_pct == 200.0


def test_null_price_and_unmatched_date_fall_to_last_bands(spark):
    t = golden(spark)
    extra = spark.createDataFrame([(10, 19000101, 1, "Z", 2, None, d(5), "M")], FACT)
    t = t.__class__(**{**t.__dict__, "fact": t.fact.unionByName(extra)})
    lines = enrich.enrich_lines(unify_lines(t), as_of=dt.date(2008, 12, 31))
    r = lines.where("order_number = 'Z'").first()
    assert (r.profit_margin_pct, r.order_value_category, r.profitability_status, r.price_tier, r.season) == (
        0.0, "Micro Transaction", "Unprofitable", "Budget", "Fall")
    assert r.order_date is None and r.is_weekend is False


def test_null_customer_key_is_an_orphan_and_unlabelled(spark):
    t = golden(spark)
    extra = spark.createDataFrame([(10, 20081228, None, "N", 1, d(10), d(5), "M")], FACT)
    t = t.__class__(**{**t.__dict__, "fact": t.fact.unionByName(extra)})
    tabs = t.by_name()
    tabs["factsalestable"] = cleanse.deduplicate_sales(t.fact)
    orphans = {r.check_name: r.orphan_keys for r in quality.orphan_report(tabs).collect()}
    assert orphans["fact_customer"] == 1
    lines = enrich.enrich_lines(unify_lines(t), as_of=dt.date(2008, 12, 31))
    assert lines.where("order_number = 'N'").first().customer_segment is None


def test_empty_fact_gives_empty_marts(spark):
    t = golden(spark)
    t = t.__class__(**{**t.__dict__, "fact": t.fact.limit(0)})
    lines = enrich.enrich_lines(unify_lines(t), as_of=dt.date(2008, 12, 31))
    assert marts.customer_summary(lines).count() == 0
    from salesmart.operators import reports
    k = reports.headline_kpis(lines).first()
    assert k.total_revenue is None and k.total_orders == 0 and k.avg_order_value == 0.0


def test_march_is_compared_with_january(spark):
    days = [dt.date(2021, 1, 5), dt.date(2021, 3, 9)]
    t = golden(spark)
    fact = spark.createDataFrame([(10, 20210105, 1, "J", 1, d(100), d(50), "M"),
                                  (10, 20210309, 1, "K", 1, d(150), d(50), "M")], FACT)
    t = tables(spark, [tuple(r) for r in fact.collect()], [tuple(r) for r in t.customer.collect()],
               date_rows(days), [tuple(r) for r in t.region.collect()], [tuple(r) for r in t.product.collect()],
               [tuple(r) for r in t.subcategory.collect()], [tuple(r) for r in t.category.collect()])
    lines = enrich.enrich_lines(unify_lines(t))
    rows = {r.month_num: r for r in marts.monthly_sales_summary(lines).collect()}
    assert rows[3].previous_month_revenue == 100 and rows[3].mom_growth_pct == 50.0
