"""Lines kept together by customer: same rows, a split house account, and no further shuffle."""

import math
import re
from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual
from salesmart.operators import  together, unify
from salesmart.operators.together import PART
from salesmart.plans import enrich
from salesmart.streaming import sales_stream
from tests.salesdata import golden


def _with_house_account(spark):
    tables = golden(spark)
    # Made up for the test: one customer buys 40 products, and 40 lines have no customer.
    line = tables.fact.limit(1).crossJoin(spark.range(1000, 1040))
    house, nobody = (line.withColumns({"ProductKey": F.col("id"), "CustomerKey": F.lit(key).cast("long")}).drop("id")
                     for key in (tables.customer.first()["CustomerKey"], None))
    return replace(tables, fact=tables.fact.unionByName(house).unionByName(nobody))


def test_lines_of_a_house_account_are_split_and_joined_where_they_lie(spark):
    tables = _with_house_account(spark)
    stored = enrich.materialize(unify.unify_dealt_lines(tables), "unified")

    parts = stored.filter("product_key >= 1000").groupBy("customer_key").agg(F.count_distinct(PART).alias("n")).collect()
    assert len(parts) == 2 and all(r["n"] > 1 for r in parts)
    plain = unify.unify_lines(tables)
    assertDataFrameEqual(stored.drop(PART), plain)
    assertDataFrameEqual(enrich.enrich_lines(stored), enrich.enrich_lines(plain))

    by_part = stored.groupBy("customer_key", PART).agg(F.sum("total_sales"))
    assert "Exchange" not in by_part._jdf.queryExecution().executedPlan().toString()


def _enriched_with_part(spark):
    return enrich.materialize(enrich.enrich_lines(
        enrich.materialize(unify.unify_dealt_lines(_with_house_account(spark)), "unified"), columns=(*enrich.ENRICHED_COLUMNS, PART)), "enriched")


def test_streamed_days_are_counted_without_repeating_lines(spark):
    stored = _enriched_with_part(spark)
    figures = sales_stream.daily_figures(stored)
    assert "Expand" not in figures._jdf.queryExecution().executedPlan().toString()
    assertDataFrameEqual(figures, sales_stream.daily_figures(stored.drop(PART)))
    expected = stored.groupBy("order_date").agg(
        F.count_distinct("order_number").alias("number_of_orders"), F.count_distinct("customer_key").alias("number_of_customers"))
    assertDataFrameEqual(figures.select(*expected.columns), expected)


def test_lines_are_dealt_over_more_tasks_when_there_are_more_of_them(spark, monkeypatch):
    tables = _with_house_account(spark)
    rows = tables.fact.count()
    monkeypatch.setattr(together, "ROWS_PER_TASK", 4)
    tasks = math.ceil(rows / 4)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = unify.unify_dealt_lines(tables)
    assert dealt.rdd.getNumPartitions() == tasks
    stored = enrich.materialize(dealt, "unified")
    assertDataFrameEqual(stored.drop(PART), unify.unify_lines(tables))
    plan = stored.groupBy("customer_key", PART).count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and f"out of {tasks}" in plan
