"""Keeping each customer's lines together, so that joins on the customer move them once.

Lines are dealt over tasks by customer and part.  Ordinary customers have the
single part 0.  A customer with more lines than an even share (a house account)
and lines without a customer are split into parts from 1 on by product, so no task
holds them all and the lines of one customer and product still share a part.
The number of tasks follows the number of rows: each task sorts its lines several
times, and lines that do not fit in its memory would go to disk each time.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import model
from salesmart.session import TASKS

PART = "customer_part"

#: Sales rows of one task, few enough to be sorted in memory with all columns of the enriched lines.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class CustomerParts:
    """The customers whose lines are split, and into how many parts."""

    large: tuple[int, ...]
    parts: int

    def _is_large(self, customer: str) -> Column:
        return F.col(customer).isin(*self.large) if self.large else F.lit(False)

    def deal(self, fact: DataFrame) -> DataFrame:
        """Sales rows with their part, those of one customer and part in one task."""
        spread = F.pmod(F.hash("ProductKey"), F.lit(self.parts)) + 1
        split = F.col("CustomerKey").isNull() | self._is_large("CustomerKey")
        dealt = fact.withColumn(PART, F.when(split, spread).otherwise(0)).withMetadata(PART, {TASKS: self.parts})
        # With their number named, Spark does not merge small compressed partitions into tasks with too many rows.
        return dealt.repartition(self.parts, "CustomerKey", PART)

    def in_every_part(self, customers: DataFrame, key: str) -> DataFrame:
        """Each customer row once for every part that lines of the customer can have."""
        every = F.sequence(F.lit(1), F.lit(self.parts))
        return customers.withColumn("_part", F.explode(F.when(self._is_large(key), every).otherwise(F.array(F.lit(0)))))


def customer_parts(fact: DataFrame) -> CustomerParts:
    """Find the customers with more than an even share of the sales rows; fewer than there are tasks."""
    rows = fact.count()
    parts = max(int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_TASK))
    lines = fact.groupBy("CustomerKey").agg(F.count(F.lit(1)).alias("n"))
    large = lines.filter(F.col("CustomerKey").isNotNull() & (F.col("n") > rows / parts)).collect()
    return CustomerParts(tuple(sorted(r["CustomerKey"] for r in large)), parts)


def for_each_customer(lines: DataFrame, aggregate: Callable[..., DataFrame]) -> DataFrame:
    """`aggregate(lines, *further)`, which groups lines by customer and the columns `further`, for all lines.

    Lines that carry their part are grouped where they lie, so no task sorts more
    than its own lines; only those of split customers are brought together.
    """
    if PART not in lines.columns:
        return aggregate(lines)
    whole = aggregate(lines.filter(F.col(PART) == 0), PART).drop(PART)
    return whole.unionByName(aggregate(lines.filter(F.col(PART) > 0)))


def count_customers(lines: DataFrame, *groups: str) -> DataFrame:
    """Number of different customers in each group of the lines, as `unique_customers`.

    Lines that carry their part are counted where they lie: an ordinary customer has all
    lines in one task, so only split customers are compared between tasks.
    """
    if PART not in lines.columns:
        return lines.groupBy(*groups).agg(F.count_distinct("customer_key").alias("unique_customers"))
    once = lines.select(*groups, "customer_key", PART).distinct()
    return once.groupBy(*groups).agg(different_customers().alias("unique_customers"))


def different_customers() -> Column:
    """Number of different customers in rows that hold each customer and part once."""
    whole = F.count_if((F.col(PART) == 0) & F.col("customer_key").isNotNull())
    return whole + F.count_distinct(F.when(F.col(PART) > 0, F.col("customer_key")))


def with_counts(grouped: DataFrame, groups: tuple[str, ...], *counts: DataFrame) -> DataFrame:
    """`grouped` with the further columns of `counts`, which have the same groups; NULL is a group like any other."""
    for count in counts:
        named = count.withColumnsRenamed({g: f"_{g}" for g in groups})
        same = reduce(Column.__and__, (F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups))
        grouped = grouped.join(named, same).drop(*(f"_{g}" for g in groups))
    return grouped
