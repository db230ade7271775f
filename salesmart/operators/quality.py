"""Data-quality checks: repeated keys, NULL profiles, orphan keys, negative values.

Every check is one aggregate per table, so a table is scanned once per
check instead of once per column, and nothing is collected to the driver
except the final pass/fail verdict that the pipeline reports as a warning.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import model


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_report(
    tables: dict[str, DataFrame], keys: dict[str, tuple] | None = None, deduplicated: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Per table: total rows, distinct keys (NULLs equal) and surplus rows.

    Where a table's rows are given `deduplicated` by the same key, their number is the
    number of distinct keys, and the table is not shuffled to find it.
    """
    keys = keys or model.TABLE_KEYS
    rows = []
    for name, df in tables.items():
        total = F.count(F.lit(1))
        if name in (deduplicated or {}):
            counts = df.agg(total.alias("total_rows")).crossJoin(deduplicated[name].agg(total.alias("distinct_keys")))
        else:
            key = F.struct(*[F.col(k) for k in keys[name]])
            counts = df.agg(total.alias("total_rows"), F.count_distinct(key).alias("distinct_keys"))
        rows.append(
            counts.select(
                F.lit(name).alias("table_name"),
                "total_rows",
                "distinct_keys",
                (F.col("total_rows") - F.col("distinct_keys")).alias("duplicates"),
            )
        )
    return _union(rows)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count and share of each column that holds NULLs; no rows for an empty table."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )
    long = counts.unpivot("_rows", df.columns, "column_name", "null_count")
    return long.where(F.col("null_count") > 0).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        ((F.col("null_count") / F.col("_rows")) * 100).cast("double").alias("null_pct"),
    )


def null_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([null_profile(df, name) for name, df in tables.items()])


def _child_values(child: DataFrame, column: str) -> DataFrame:
    return child.groupBy(F.col(column).alias("key_value")).agg(F.count(F.lit(1)).alias("child_rows"))


def _orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child key values with no equal parent value; NULL is always an orphan."""
    values = _child_values(child, child_col)
    parents = parent.select(F.col(parent_col).alias("_parent")).where(F.col("_parent").isNotNull())
    return values.join(parents, values.key_value == parents._parent, "left_anti")


def orphan_key_values(tables: dict[str, DataFrame], checks=model.FOREIGN_KEYS) -> DataFrame:
    """One row per orphan child key value of each check, with its row count."""
    return _union(
        [
            _orphans(tables[child], child_col, tables[parent], parent_col).select(
                F.lit(name).alias("check_name"),
                F.col("key_value").cast("long").alias("key_value"),
                "child_rows",
            )
            for name, child, child_col, parent, parent_col in checks
        ]
    )


def orphan_report(tables: dict[str, DataFrame], checks=model.FOREIGN_KEYS) -> DataFrame:
    """Number of orphan key values (not rows) per referential check."""
    return _union(
        [
            _orphans(tables[child], child_col, tables[parent], parent_col)
            .agg(F.count(F.lit(1)).alias("orphan_keys"))
            .select(F.lit(name).alias("check_name"), "orphan_keys")
            for name, child, child_col, parent, parent_col in checks
        ]
    )


def range_report(fact: DataFrame, checks=model.NON_NEGATIVE) -> DataFrame:
    """Rows below zero per measure; zero and NULL pass."""
    return fact.agg(*[F.count_if(F.col(c) < 0).alias(name) for name, c in checks])


def quality_verdict(orphans: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row: no orphan keys at all, and no negative values at all."""
    range_cols = [c for c in ranges.columns]
    counts = orphans.select(F.lit("orphan").alias("kind"), F.col("orphan_keys").alias("n")).unionByName(
        ranges.unpivot([], range_cols, "check", "n").select(F.lit("range").alias("kind"), "n")
    )
    return counts.agg(
        F.coalesce(F.min(F.when(F.col("kind") == "orphan", F.col("n") == 0)), F.lit(True)).alias(
            "referential_integrity_ok"
        ),
        F.coalesce(F.min(F.when(F.col("kind") == "range", F.col("n") == 0)), F.lit(True)).alias(
            "ranges_ok"
        ),
    )


def warn_on_failures(verdict: DataFrame) -> dict[str, bool]:
    """Evaluate the verdict and warn for each failed check; never raises."""
    row = verdict.first()
    result = row.asDict() if row else {}
    for check, ok in result.items():
        if not ok:
            warnings.warn(f"data quality check failed: {check}", stacklevel=2)
    return result


def duplicate_dimension_keys(dimensions: dict[str, DataFrame], keys=model.DIMENSION_KEYS) -> DataFrame:
    """Every repeated dimension key: its copies and distinct versions (NULLs equal)."""
    frames = []
    for name, df in dimensions.items():
        key = keys[name]
        frames.append(
            df.groupBy(F.col(key).alias("key_value"))
            .agg(
                F.count(F.lit(1)).alias("copies"),
                F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("versions"),
            )
            .where(F.col("copies") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.col("key_value").cast("long").alias("key_value"),
                "copies",
                "versions",
            )
        )
    return _union(frames)


def _has_parent(lines: DataFrame, column: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(parent_col).alias(f"_{flag}")).where(F.col(f"_{flag}").isNotNull()).distinct()
    joined = lines.join(keys, lines[column] == keys[f"_{flag}"], "left")
    return joined.withColumn(
        flag, F.col(column).isNotNull() & F.col(f"_{flag}").isNull()
    ).drop(f"_{flag}")


def invalid_sales_lines(dedup_fact: DataFrame, product: DataFrame, customer: DataFrame, date: DataFrame) -> DataFrame:
    """Deduplicated lines failing a key, reference or range check, with the reasons."""
    lines = dedup_fact.withColumn(
        "missing_key", reduce(lambda a, b: a | b, [F.col(k).isNull() for k in model.FACT_KEY])
    )
    lines = _has_parent(lines, "ProductKey", product, "ProductKey", "orphan_product")
    lines = _has_parent(lines, "CustomerKey", customer, "CustomerKey", "orphan_customer")
    lines = _has_parent(lines, "OrderDateKey", date, "DateKey", "orphan_date")
    lines = lines.withColumns(
        {
            "negative_quantity": F.coalesce(F.col("OrderQuantity") < 0, F.lit(False)),
            "negative_price": F.coalesce(F.col("List_Price") < 0, F.lit(False)),
            "negative_cost": F.coalesce(F.col("Product_Cost") < 0, F.lit(False)),
        }
    )
    flags = ["missing_key", "orphan_product", "orphan_customer", "orphan_date",
             "negative_quantity", "negative_price", "negative_cost"]
    return lines.where(reduce(lambda a, b: a | b, [F.col(f) for f in flags])).select(
        *model.FACT_KEY, *flags
    )
