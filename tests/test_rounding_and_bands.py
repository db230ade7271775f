"""Exact rounding and ordered bands."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions import pct_r2, ratio_r2
from salesmart.operators.customers import segment_expr


def expected_pct(n: Decimal, d: Decimal):
    if d == 0:
        return None
    q = (n / d * 100)
    return float(abs(q).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(q))


def test_half_cent_boundaries(spark):
    rows = [("1.005", "1"), ("-1.005", "1"), ("39.995", "100"), ("2", "3"), ("-2", "3"),
            ("1", "0"), (None, "5"), ("0", "7"), ("123456789.99", "0.07")]
    df = spark.createDataFrame(rows, "n string, d string").select(
        F.col("n").cast("decimal(18,2)").alias("n"), F.col("d").cast("decimal(18,2)").alias("d"))
    got = df.select("n", "d", ratio_r2("n", "d").alias("r"), pct_r2("n", "d").alias("p")).collect()
    for row in got:
        if row.n is None or row.d == 0:
            assert row.r is None and row.p is None
            continue
        q = row.n / row.d
        assert row.r == float(abs(q).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(q))
        assert row.p == expected_pct(row.n, row.d)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**7, 10**7)), min_size=1, max_size=40))
def test_pct_matches_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame([(a, b) for a, b in pairs], "a long, b long").select(
        (F.col("a").cast("decimal(18,2)") / 100).cast("decimal(18,2)").alias("n"),
        (F.col("b").cast("decimal(18,2)") / 100).cast("decimal(18,2)").alias("d"))
    for row in df.select("n", "d", pct_r2("n", "d").alias("p")).collect():
        assert row.p == expected_pct(row.n, row.d)


SEGMENT_RULES = (
    (lambda r, f, m, s: s >= 13, "Champions"),
    (lambda r, f, m, s: s >= 10 and r >= 4, "Loyal Customers"),
    (lambda r, f, m, s: s >= 10, "At Risk"),
    (lambda r, f, m, s: s >= 7 and m >= 4, "Big Spenders"),
    (lambda r, f, m, s: s >= 7, "Potential Loyalists"),
    (lambda r, f, m, s: r >= 4 and f <= 2, "New Customers"),
    (lambda r, f, m, s: r <= 2 and f >= 3, "Hibernating"),
    (lambda r, f, m, s: r <= 2, "Lost Customers"),
)


def python_segment(r, f, m):
    s = r + f + m
    for rule, label in SEGMENT_RULES:
        if rule(r, f, m, s):
            return label
    return "Occasional Buyers"


def test_all_125_score_triples(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "recency_score int, frequency_score int, monetary_score int")
    df = df.withColumn("rfm_score", F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score"))
    got = {(r.recency_score, r.frequency_score, r.monetary_score): r.seg
           for r in df.select("*", segment_expr().alias("seg")).collect()}
    assert len(got) == 125
    for (r, f, m), label in got.items():
        assert label == python_segment(r, f, m), (r, f, m)
    reached = {}
    for label in got.values():
        reached[label] = reached.get(label, 0) + 1
    assert reached == {"Champions": 10, "Loyal Customers": 25, "At Risk": 18, "Big Spenders": 15,
                       "Potential Loyalists": 37, "New Customers": 1, "Hibernating": 4,
                       "Lost Customers": 12, "Occasional Buyers": 3}
