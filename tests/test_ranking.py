"""Distributed ranks agree with a brute-force ordering, ties and NULLs included."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.operators.ranking import grouped_rank, ordered_rank


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        revenue = None if rnd.random() < 0.05 else Decimal(rnd.choice([0, 10, 10, 25, 99, 1000])) + Decimal(rnd.randint(0, 3))
        group = None if rnd.random() < 0.05 else (0 if rnd.random() < 0.4 else rnd.randint(1, 9))
        rows.append((i, group, revenue))
    return rows


def _sort_key(row):
    key, group, revenue = row
    return (revenue is None, -(revenue or 0), key)


def test_ordered_rank_and_running_total(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, g long, revenue decimal(38,2)").repartition(5)
    out = ordered_rank(df, [F.col("revenue").desc_nulls_last(), F.col("k").asc_nulls_last()], "rank",
                       running=("revenue", "cum"), total=("revenue", "all"))
    got = {r.k: (r["rank"], r.cum, r["all"]) for r in out.collect()}
    expected_total = sum(r[2] for r in rows if r[2] is not None)
    running = None
    for position, row in enumerate(sorted(rows, key=_sort_key), start=1):
        if row[2] is not None:
            running = row[2] if running is None else running + row[2]
        assert got[row[0]] == (position, running, expected_total)


def test_grouped_rank_with_hot_group(spark):
    rows = _rows(600, seed=11)
    df = spark.createDataFrame(rows, "k long, g long, revenue decimal(38,2)").repartition(7)
    out = grouped_rank(df, ["g"], [F.col("revenue").desc_nulls_last(), F.col("k").asc_nulls_last()],
                       "rank", total=("revenue", "group_total"))
    got = {r.k: (r["rank"], r.group_total) for r in out.collect()}
    assert len(got) == len(rows)
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    for members in groups.values():
        total = sum((r[2] for r in members if r[2] is not None), Decimal(0))
        has_value = any(r[2] is not None for r in members)
        for position, row in enumerate(sorted(members, key=_sort_key), start=1):
            assert got[row[0]] == (position, total if has_value else None)


def test_rank_is_independent_of_partitioning(spark):
    rows = _rows(300, seed=3)
    order = [F.col("revenue").desc_nulls_last(), F.col("k").asc_nulls_last()]
    results = []
    for parts in (1, 3, 11):
        df = spark.createDataFrame(rows, "k long, g long, revenue decimal(38,2)").repartition(parts)
        results.append(sorted((r.k, r["rank"]) for r in ordered_rank(df, order, "rank").collect()))
    assert results[0] == results[1] == results[2]
