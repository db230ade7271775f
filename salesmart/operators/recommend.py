"""Product recommendations from taste groups.

The customer-by-product matrix of purchases is factorised by subspace iteration: a few
directions are multiplied with the matrix and its transpose and made orthogonal again,
which turns them towards those along which buying habits differ most.  Customers on
the same sides of these directions form a group, and each group ranks all products by
the share of its members that bought them.  A customer gets the first products of the
ranking that are new to them, so the work grows with the purchases and not with
customers times products.

Sums are taken over whole numbers, so the result does not depend on the order of rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.ranking import grouped_rank
from salesmart.session import materialize

_ONE = float(1 << 28)


def _exact_sum(value: Column) -> Column:
    """Sum in fixed point."""
    return F.sum(F.round(value * _ONE).cast("long")) / _ONE


def _orthogonal(vectors: DataFrame, names: list[str]) -> DataFrame:
    """Make the columns orthogonal and of length 1, the first kept in place and the others by falling length.

    Only their products with each other reach the driver.
    """
    pairs = [(a, b) for k, a in enumerate(names) for b in names[:k + 1]]
    sums = vectors.agg(*(_exact_sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs)).first()
    products = np.eye(len(names)) * 1e-9
    for k, a in enumerate(names):
        for j, b in enumerate(names[:k + 1]):
            products[k, j] = products[j, k] = products[k, j] + (sums[f"{a}_{b}"] or 0.0)
    # First take the share of the first column out of the others.
    apart = np.eye(len(names))
    apart[0, 1:] = -products[0, 1:] / products[0, 0]
    lengths, turned = np.linalg.eigh((apart.T @ products @ apart)[1:, 1:])
    turn = np.zeros_like(products)
    turn[0, 0] = products[0, 0] ** -0.5
    turn[1:, 1:] = turned[:, ::-1] / np.sqrt(np.maximum(lengths[::-1], 1e-6))
    turn = apart @ turn
    return vectors.withColumns({name: sum(F.col(a) * float(turn[j, k]) for j, a in enumerate(names)) for k, name in enumerate(names)})


def taste_groups(bought: DataFrame, directions: int = 4, rounds: int = 2) -> DataFrame:
    """Return (customer_key, bought, taste): each customer's number of products and group, below 2 ** `directions`.

    `bought` has one row for each customer and product.
    """
    names = [f"v{k}" for k in range(directions + 1)]
    customers = materialize(bought.groupBy("customer_key").agg(F.count(F.lit(1)).alias("bought")), "buyers")
    products = bought.groupBy("product_key").agg(F.count(F.lit(1)).alias("buyers"))
    total = float(max(bought.count(), 1))
    # The first direction only tells how popular a product is; the others start anywhere.
    size = F.sqrt(F.col("buyers") / total)
    sides = {name: size * (F.shiftright(F.xxhash64("product_key"), k).bitwiseAND(F.lit(1)) * 2 - 1) for k, name in enumerate(names) if k}
    products = materialize(products.withColumns({names[0]: size, **sides}), "product-directions")

    def of_customers(vectors: DataFrame) -> DataFrame:
        sums = bought.join(vectors, "product_key").groupBy("customer_key").agg(*(_exact_sum(F.col(n) / F.sqrt("buyers")).alias(n) for n in names))
        return sums.join(customers, "customer_key").withColumns({n: F.col(n) / F.sqrt("bought") for n in names})

    for _ in range(rounds):
        sums = (bought.join(of_customers(_orthogonal(products, names)), "customer_key").groupBy("product_key")
                .agg(*(_exact_sum(F.col(n) / F.sqrt("bought")).alias(n) for n in names)))
        products = materialize(sums.join(products.select("product_key", "buyers"), "product_key")
                               .withColumns({n: F.col(n) / F.sqrt("buyers") for n in names}), "product-directions")
    # Someone who buys a lot lies further out in every direction, so places are taken relative to the first.
    placed = materialize(of_customers(_orthogonal(products, names)).select(
        "customer_key", "bought", *(F.coalesce(F.try_divide(n, names[0]), F.lit(0.0)).alias(n) for n in names[1:])), "customer-directions")
    middle = placed.agg(*(_exact_sum(F.least(F.greatest(F.col(n), F.lit(-100.0)), F.lit(100.0))).alias(n) for n in names[1:]), F.count(F.lit(1)).alias("n")).first()
    taste = sum((F.col(n) > (middle[n] or 0.0) / max(middle["n"], 1)).cast("int") * (1 << k) for k, n in enumerate(names[1:]))
    return placed.select("customer_key", "bought", taste.alias("taste"))


def product_recommendations(fact: DataFrame, k: int = 10, directions: int = 4, prior_customers: float = 100.0) -> DataFrame:
    """The `k` products each customer is most likely to buy next among those they never bought.

    `fact` holds sales rows; those without a customer or product are left out.  score is
    the share of the customer's taste group that bought the product, mixed with that of
    `prior_customers` average customers; ties go to the smaller product key.  A customer
    gets fewer than `k` rows only if fewer such products are sold at all.
    """
    bought = materialize(fact.select(F.col("CustomerKey").alias("customer_key"), F.col("ProductKey").alias("product_key")).dropna().distinct(), "bought")
    customers = materialize(taste_groups(bought, directions), "taste-groups")
    sizes = customers.groupBy("taste").agg(F.count(F.lit(1)).alias("members"))
    n_customers = customers.count()

    # At most 2 ** directions rows for each product.
    products = bought.groupBy("product_key").agg(F.count(F.lit(1)).alias("buyers"))
    everything = products.withColumn("taste", F.explode(F.sequence(F.lit(0), F.lit((1 << directions) - 1)))).join(sizes, "taste")
    sold = bought.join(customers, "customer_key").groupBy("taste", "product_key").agg(F.count(F.lit(1)).alias("members_buying"))
    score = (F.coalesce("members_buying", F.lit(0)) + prior_customers * F.col("buyers") / float(max(n_customers, 1))) / (F.col("members") + prior_customers)
    scored = everything.join(sold, ["taste", "product_key"], "left").select("taste", "product_key", score.alias("score"))
    ranking = materialize(grouped_rank(scored, ["taste"], [F.desc("score"), F.asc("product_key")], "place"), "taste-rankings")

    # Of the first k + n places, at most n are taken by the n products that a customer has.
    looked_at = customers.withColumn("place", F.explode(F.sequence(F.lit(1), (F.col("bought") + k).cast("int"))))
    new = looked_at.join(ranking, ["taste", "place"]).join(bought, ["customer_key", "product_key"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_key").orderBy("place"))
    return new.withColumn("rank", rank).filter(F.col("rank") <= k).select("customer_key", "rank", "product_key", "score")
