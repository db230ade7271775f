"""Distributed ordered ranks and running totals.

A plain `row_number()` or running sum over an unpartitioned window moves
every row to a single task.  Instead the rows are range-partitioned and
sorted by the full ordering (Spark samples the composite key, so a value
shared by many rows is still split across tasks), the sorted result is
written once with its partition number and position so that they are fixed,
and each row's rank is the count of rows in earlier partitions plus its
position in its own.
Only one row per partition travels to the executors as a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import broadcast_if_small, materialize


def _sorted_checkpoint(df: DataFrame, order: list[Column]) -> DataFrame:
    ordered = df.orderBy(*order).withColumns(
        {"_part": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()}
    )
    return materialize(ordered, "ranked")


def ordered_rank(
    df: DataFrame,
    order: list[Column],
    rank_name: str,
    running: tuple[str, str] | None = None,
    total: tuple[str, str] | None = None,
    rank_type: str = "int",
) -> DataFrame:
    """Add `rank_name` = 1..n in `order`; optionally a running sum and a grand total.

    `running` is (value column, output name): the sum of the value over this
    row and all earlier rows, NULLs adding nothing.  `total` is (value
    column, output name): the sum of the value over all rows, attached to
    every row.  The order must be total (end it with the grain's keys) for
    the result to be deterministic.
    """
    ordered = _sorted_checkpoint(df, order)
    aggs = [F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first")]
    if running:
        aggs.append(F.sum(running[0]).alias("_part_sum"))
    if total:
        aggs.append(F.sum(total[0]).alias("_part_total"))
    stats = ordered.groupBy("_part").agg(*aggs)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    offsets = [F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before")]
    if running:
        offsets.append(F.sum("_part_sum").over(before).alias("_sum_before"))
    if total:
        offsets.append(
            F.sum("_part_total").over(whole).cast(df.schema[total[0]].dataType).alias(total[1])
        )
    # One row per partition of the sorted data: a bounded broadcast.
    stats = stats.select("_part", "_first", *offsets)
    ranked = ordered.join(F.broadcast(stats), "_part").withColumn(
        rank_name, (F.col("_rows_before") + F.col("_seq") - F.col("_first") + 1).cast(rank_type)
    )
    if running:
        value, name = running
        within = Window.partitionBy("_part").orderBy("_seq").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ranked = ranked.withColumn("_within", F.sum(value).over(within)).withColumn(
            name,
            F.coalesce(
                F.col("_sum_before") + F.col("_within"), F.col("_sum_before"), F.col("_within")
            ).cast(df.schema[value].dataType),
        )
    return ranked.drop("_part", "_seq", "_first", "_rows_before", "_sum_before", "_within")


def grouped_rank(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    rank_name: str,
    total: tuple[str, str] | None = None,
    rank_type: str = "int",
) -> DataFrame:
    """Add `rank_name` = 1..n within each group (NULL group values are one group).

    All rows are sorted by group and `order` across range partitions; a rank is
    the row's global position minus that of its group's first row, so a very
    large group is spread over many tasks.  `total` is (value column, output
    name): the group's sum of the value, attached to each of its rows.
    """
    keyed = ordered_rank(df, [*(F.col(g).asc_nulls_first() for g in groups), *order], "_global", rank_type="long")
    aggs = [F.min("_global").alias("_start")]
    if total:
        aggs.append(F.sum(total[0]).cast(df.schema[total[0]].dataType).alias(total[1]))
    starts = keyed.groupBy(*[F.col(g).alias(f"_g_{g}") for g in groups]).agg(*aggs)
    starts = broadcast_if_small(starts, starts.count())
    cond = [keyed[g].eqNullSafe(starts[f"_g_{g}"]) for g in groups]
    joined = keyed.join(starts, cond, "inner")
    extra = [F.col(total[1])] if total else []
    return joined.select(
        *[keyed[c] for c in df.columns],
        *extra,
        (F.col("_global") - F.col("_start") + 1).cast(rank_type).alias(rank_name),
    )
