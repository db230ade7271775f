"""Approximate reports stay within their stated error of a brute-force count."""

import math
import os

from pyspark.sql import functions as F

from salesmart.operators import approx
from salesmart.plans import jobs


def _within(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact, abs(estimate - exact) <= 0.10 * exact


def test_monthly_customers(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    lines = jobs.unified_lines(spark, source)
    got = {(r.order_year, r.month_num): (r.exact_lines, r.approx_customers)
           for r in approx.approx_monthly_customers(lines).collect()}
    exact = {(r.y, r.m): (r.n, r.c) for r in lines.groupBy(
        F.year("order_date").alias("y"), F.month("order_date").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_key").alias("c")).collect()}
    assert got.keys() == exact.keys()
    close = 0
    for key, (n, c) in exact.items():
        assert got[key][0] == n
        five, ten = _within(got[key][1], c)
        assert ten and (c > 0 or got[key][1] == 0)
        close += five
    assert close >= 0.95 * len(exact)


def test_product_reach_exact_for_small_counts(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    fact = jobs.deduplicate_sales(spark, source)
    got = {r.ProductKey: (r.lines, r.approx_customers) for r in approx.approx_product_reach(fact).collect()}
    exact = {r.ProductKey: (r.n, r.c) for r in fact.groupBy("ProductKey").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("CustomerKey").alias("c")).collect()}
    assert got.keys() == exact.keys()
    for key, (n, c) in exact.items():
        assert got[key][0] == n
        if c <= 100:
            assert got[key][1] == c
        else:
            assert _within(got[key][1], c)[1]


def test_quantiles_are_line_values_near_the_rank(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    lines = jobs.unified_lines(spark, source).where(F.col("total_sales").isNotNull())
    values = {}
    for r in lines.select("product_category", "total_sales").collect():
        values.setdefault(r.product_category, []).append(r.total_sales)
    for r in approx.approx_line_value_quantiles(lines).collect():
        data = sorted(values[r.product_category])
        n = len(data)
        assert r.n == n
        for q, v in ((0.5, r.p50_sales), (0.9, r.p90_sales), (0.99, r.p99_sales)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(data) if x == v]
            assert ranks, "quantile must be one of the line values"
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_product_reach_around_a_hundred_customers(spark):
    rows = [(p, c) for p in (99, 100, 101) for c in range(p)] + [(7, None)]
    found = approx.approx_product_reach(spark.createDataFrame(rows, "ProductKey long, CustomerKey long")).collect()
    assert {r.ProductKey: r.approx_customers for r in found} == {99: 99, 100: 100, 101: 101, 7: 0}
