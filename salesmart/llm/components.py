"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize


def _attach_least(links: DataFrame) -> DataFrame:
    """Add to each link (node, other) the least node among `node` and its neighbours.

    The minimum is combined before the shuffle and joined back, so a node with
    very many links is split by adaptive execution instead of filling one task.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least")).hint("rebalance")
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def connected_components(links: DataFrame, label: str = "components") -> DataFrame:
    """Return (node, component): the least node reachable from each node of `links`.

    `links` has two columns of one type, read as undirected links; self-links and
    repeats are harmless, nulls are ignored, and an empty table gives an empty result.
    Alternating large-star and small-star steps shrink every component to a star
    around its least node in a logarithmic number of rounds.  Each round is written
    under the checkpoint folder, so a lost executor never replays earlier rounds.
    """
    a, b = links.columns[:2]
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    edges = materialize(edges, label)
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        # Large star: every greater neighbour moves to the least neighbour.
        large = (_attach_least(both).filter("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")))
        # Small star: every smaller neighbour moves to the least neighbour.
        small = _attach_least(large.distinct())
        edges = materialize(
            small.select(F.explode(F.array(F.struct("node", F.col("least").alias("other")),
                                           F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("e"))
            .select("e.*").filter("node != other").distinct(), label)
        state = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")).alias("h")).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("other").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)
