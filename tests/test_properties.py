"""Whole-result properties: sampling bounds, rerun stability, partition independence."""

import os
from collections import Counter

from salesmart.plans import jobs
from tests.sql_compare import normalise


def test_sample_rows_are_unified_lines(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    unified = Counter(normalise([tuple(r) for r in jobs.unified_lines(spark, source).collect()]))
    sample = Counter(normalise([tuple(r) for r in jobs.sample_unified_rows(spark, source).collect()]))
    assert sum(sample.values()) == min(10, sum(unified.values()))
    assert all(unified[row] >= n for row, n in sample.items())


def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(normalise([tuple(r) for r in jobs.vw_customer_behavior(spark, source).collect()]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_rerun_changes_nothing(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    first = normalise([tuple(r) for r in jobs.revenue_pareto(spark, source).collect()])
    assert normalise([tuple(r) for r in jobs.revenue_pareto(spark, source).collect()]) == first
