"""Recommendations: what every customer must get, and whether they foretell first purchases."""

import os

from pyspark.sql import functions as F

from salesmart.operators import cleanse
from salesmart.operators.recommend import product_recommendations


def sales(spark, pairs):
    return spark.createDataFrame(pairs, "CustomerKey long, ProductKey long")


def test_every_customer_gets_new_products(spark):
    pairs = [(c, p) for c in range(40) for p in range(12) if (c * 7 + p * 5) % 4 == 0] + [(100, p) for p in range(12)] + [(101, p) for p in range(10)]
    found = product_recommendations(sales(spark, pairs + [(None, 3), (5, None)]), k=4).collect()
    own = {}
    for r in sorted(found, key=lambda r: (r.customer_key, r.rank)):
        own.setdefault(r.customer_key, []).append(r)
    for customer in {c for c, _ in pairs}:
        left = set(range(12)) - {p for c, p in pairs if c == customer}
        rows = own.get(customer, [])
        assert [r.rank for r in rows] == list(range(1, min(4, len(left)) + 1))
        assert len({r.product_key for r in rows}) == len(rows) and {r.product_key for r in rows} <= left
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    shuffled = sales(spark, pairs[::-1] + pairs[:50]).repartition(5)
    assert sorted(product_recommendations(shuffled, k=4).collect()) == sorted(found)
    assert product_recommendations(sales(spark, []), k=4).count() == 0


def test_tastes_are_told_apart(spark):
    # Made up for the test: two kinds of customers that buy from two halves of the range.
    pairs = [(c, (c % 2) * 50 + (c * 31 + n * n * 17) % 50) for c in range(400) for n in range(6)]
    found = product_recommendations(sales(spark, pairs), k=5)
    same = found.filter(F.col("customer_key") % 2 == F.floor(F.col("product_key") / 50)).count()
    assert same > 0.9 * found.count()


def test_better_than_random_on_later_first_purchases(spark, data_dir):
    fact = cleanse.deduplicate_sales(spark.read.parquet(os.path.join(data_dir, "sf0.01", "factsalestable.parquet")))
    past = fact.filter("OrderDateKey < 20240701")
    pair = ["CustomerKey", "ProductKey"]
    later = (fact.filter("OrderDateKey >= 20240701").select(*pair).dropna().distinct().join(past.select(*pair), pair, "left_anti")
             .join(past.select("CustomerKey").distinct(), "CustomerKey", "left_semi").join(past.select("ProductKey").distinct(), "ProductKey", "left_semi"))
    picks = product_recommendations(past)
    hits = picks.join(later, (F.col("customer_key") == F.col("CustomerKey")) & (F.col("product_key") == F.col("ProductKey"))).count()
    have = past.select(*pair).dropna().distinct().groupBy("CustomerKey").agg(F.count(F.lit(1)).alias("n"))
    n_products = past.select("ProductKey").dropna().distinct().count()
    wanted = later.groupBy("CustomerKey").agg(F.count(F.lit(1)).alias("w")).join(have, "CustomerKey")
    by_chance = wanted.agg(F.sum(F.col("w") * F.least(F.lit(1.0), 10 / (n_products - F.col("n"))))).first()[0]
    assert hits > 1.2 * by_chance, (hits, by_chance)
