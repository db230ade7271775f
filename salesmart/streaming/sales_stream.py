"""Continuously maintained sales state from a stream of fact rows.

The fact arrives as files; dimensions are static tables.  One
`foreachBatch` handler keeps four stores under a state folder:

* `dedup`: the deduplicated fact, partitioned by order month (OrderDateKey
  div 100, or one partition for date keys missing from the calendar).  A batch reads only the month partitions it touches (dynamic
  partition pruning on the partition column), deduplicates them together
  with the new rows and overwrites just those partitions.  A smaller row arriving later replaces
  the earlier survivor, exactly as batch deduplication would choose.
* `daily`: daily revenue, profit, quantity and distinct orders and
  customers, partitioned by month; only touched months are recomputed.
* `customers`: a ledger with each batch's changes to the customers' lifetime
  figures, from its added and removed survivors; reading adds them up.
* `rows_read`: the number of raw rows of each batch.

Every other write replaces whole partitions with values that depend only on
the rows seen.  A ledger entry is complete before the deduplicated rows change
and is kept from then on, so replaying a batch after a stop at any point
changes nothing, and the stream's checkpoint makes a restarted query resume
where it stopped.  No watermark is used: late rows count like any other.
"""

from __future__ import annotations

import os
import uuid
import warnings
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators import cleanse, customers, quality, unify
from salesmart.operators.together import PART, CustomerParts, count_customers, customer_parts, with_counts
from salesmart.operators.unify import clean_dimensions, join_dimensions
from salesmart.session import COMPRESSION, ensure_checkpoint_dir, write_buckets
from salesmart.sources.tables import SalesTables

MONEY = "decimal(38,2)"


@dataclass(frozen=True)
class StreamState:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")


def new_state(spark: SparkSession) -> StreamState:
    """A fresh state folder under the session's checkpoint folder."""
    return StreamState(f"{ensure_checkpoint_dir(spark).rstrip('/')}/sales-stream-{uuid.uuid4().hex}")


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored partitions at `path`, or no rows before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _month_key(date_key):
    return (date_key / 100).cast("long")


# Partition of the rows whose date key has no calendar row (the NULL day).
NO_CALENDAR_MONTH = -1


def _overwrite_partitions(df: DataFrame, path: str, partition: str, scratch: str) -> None:
    """Replace only the partitions present in `df`.

    The new content is staged first, because a plan may not overwrite the
    folder it reads from.
    """
    df.write.mode("overwrite").parquet(scratch)
    staged = df.sparkSession.read.parquet(scratch)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def _replace_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store rows under their batch, in place of what an earlier try at it left."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


class SalesStateUpdater:
    """The foreachBatch handler; `dims` are the static raw dimension tables."""

    def __init__(self, state: StreamState, dims: SalesTables, fact_schema):
        self.state = state
        self.dims = dims
        self.clean = clean_dimensions(dims)
        self.fact_schema = fact_schema
        self.state_schema = fact_schema.add("_month", "long")
        self.warned: set[str] = set()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scratch = self.state.path(f"_staging/{batch_id}-{uuid.uuid4().hex}")
        _replace_batch(batch.agg(F.count(F.lit(1)).alias("rows")), self.state.path("rows_read"), batch_id)
        # Stored once, as the merge and every quality counter read the new rows, and by customer, whose details they are joined to.
        parts = customer_parts(batch)
        dealt = self._with_month(cleanse.deduplicate_dealt_sales(batch, parts))
        incoming = write_buckets(dealt, scratch + "/incoming", ("CustomerKey", PART))
        touched = incoming.select("_month").distinct()
        dedup_path = self.state.path("dedup")
        current = _read_or_empty(spark, dedup_path, self.state_schema)
        current.join(F.broadcast(touched), "_month", "left_semi").write.mode("overwrite").parquet(scratch + "/before", compression=COMPRESSION)
        before = spark.read.schema(self.state_schema).parquet(scratch + "/before")
        if before.isEmpty():
            # All touched months are new: the new rows are their content.
            merged = incoming
            added, removed = merged, before
        else:
            merged = self._with_month(cleanse.deduplicate_sales(before.unionByName(incoming.drop(PART)).drop("_month")))
            merged.write.mode("overwrite").parquet(scratch + "/merged", compression=COMPRESSION)
            merged = spark.read.schema(self.state_schema).parquet(scratch + "/merged")
            added, removed = merged.exceptAll(before), before.exceptAll(merged)
        self._enter_customers(self._lines(added, parts).drop(PART), self._lines(removed, parts), batch_id)
        (merged.drop(PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_month").parquet(dedup_path, compression=COMPRESSION))
        self._warn_on_quality(incoming.drop("_month", PART))
        self._refresh_daily(self._lines(merged, parts), scratch + "/daily")

    def _lines(self, rows: DataFrame, parts: CustomerParts) -> DataFrame:
        """Deduplicated rows joined to their dimensions; those stored by customer and part stay where they lie."""
        return join_dimensions(rows.drop("_month"), self.clean, parts if PART in rows.columns else None)

    def _with_month(self, fact: DataFrame) -> DataFrame:
        """Partition key: the order month, or NO_CALENDAR_MONTH for an unmatched date key."""
        # The calendar holds one row per day, so its keys are a bounded broadcast.
        calendar = F.broadcast(self.dims.date.select(F.col("DateKey").alias("_calendar_key")).distinct())
        joined = fact.join(calendar, fact.OrderDateKey == calendar._calendar_key, "left")
        return joined.withColumn(
            "_month",
            F.when(F.col("_calendar_key").isNotNull(), _month_key(F.col("OrderDateKey")))
            .otherwise(F.lit(NO_CALENDAR_MONTH)).cast("long"),
        ).drop("_calendar_key")

    def _warn_on_quality(self, incoming: DataFrame) -> None:
        tables = self.dims.by_name()
        tables[model.FACT] = incoming
        checks = [c for c in model.FOREIGN_KEYS if c[1] == model.FACT]
        counts = quality.orphan_report(tables, checks).collect()
        signals = {r.check_name: r.orphan_keys for r in counts}
        signals.update(quality.range_report(incoming).first().asDict())
        for name, value in signals.items():
            if value and name not in self.warned:
                self.warned.add(name)
                warnings.warn(f"sales stream quality counter became non-zero: {name}", stacklevel=2)

    def _refresh_daily(self, lines: DataFrame, scratch: str) -> None:
        """Recompute the days of the touched months from all their lines.

        Every row without a calendar date lives in the NO_CALENDAR_MONTH
        partition, so the NULL day is rebuilt whole from that one partition.
        """
        daily = daily_figures(lines).withColumn(
            "_month", F.trunc("order_date", "month"))
        _overwrite_partitions(daily, self.state.path("daily"), "_month", scratch)

    def _enter_customers(self, added: DataFrame, removed: DataFrame, batch_id: int) -> None:
        """Enter the batch's changes of survivors into the customers' ledger, unless that is done.

        Once the entry is complete the deduplicated rows may have changed already, and
        the changes could not be found again.  A survivor is only ever replaced by a row
        with the same key, hence the same order date and customer, so first and last
        purchase dates move only with added rows, and counts and sums change by added
        minus removed lines.  Only the touched months of the state are read.
        """
        spark = added.sparkSession
        entered = self.state.path("customers_entered")
        done = _read_or_empty(spark, entered, "rows long, batch_id int")
        if not done.where(F.col("batch_id") == batch_id).isEmpty():
            return
        lines = added.withColumn("_w", F.lit(1)).unionByName(removed.withColumn("_w", F.lit(-1)))
        changes = lines.groupBy("customer_key").agg(
            F.coalesce(F.sum(F.when(F.col("order_number").isNotNull(), F.col("_w"))), F.lit(0)).cast("long").alias("total_orders"),
            F.sum(F.col("total_sales") * F.col("_w")).cast(MONEY).alias("lifetime_value"),
            F.coalesce(F.sum(F.when(F.col("total_sales").isNotNull(), F.col("_w"))), F.lit(0)).cast("long").alias("valued"),
            F.min(F.when(F.col("_w") > 0, F.col("order_date"))).alias("first_purchase_date"),
            F.max(F.when(F.col("_w") > 0, F.col("order_date"))).alias("last_purchase_date"),
        )
        _replace_batch(changes, self.state.path("customers"), batch_id)
        _replace_batch(spark.range(1).select(F.lit(1).cast("long").alias("rows")), entered, batch_id)


CUSTOMER_LEDGER_SCHEMA = (
    "customer_key long, total_orders long, lifetime_value decimal(38,2), valued long, "
    "first_purchase_date date, last_purchase_date date, batch_id int"
)


def daily_figures(lines: DataFrame) -> DataFrame:
    """Sums of each day, and its different orders and customers; these are counted apart, as together they would repeat every line."""
    sums = lines.groupBy("order_date").agg(
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast(MONEY).alias("daily_revenue"),
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast(MONEY).alias("daily_profit"),
        F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("long").alias("quantity_sold"),
    )
    orders = lines.groupBy("order_date").agg(F.count_distinct("order_number").alias("number_of_orders"))
    return with_counts(sums, ("order_date",), orders, count_customers(lines, "order_date")).withColumnRenamed("unique_customers", "number_of_customers")


def customer_figures(lines: DataFrame) -> DataFrame:
    """Additive lifetime figures per customer; recency needs the stream's as_of."""
    return lines.groupBy("customer_key").agg(
        F.count("order_number").alias("total_orders"),
        F.sum("total_sales").cast(MONEY).alias("lifetime_value"),
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"),
    )


def run_sales_stream(
    spark: SparkSession,
    fact_folder: str,
    dims: SalesTables,
    state: StreamState,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> StreamState:
    """Process every fact file available in `fact_folder` and stop.

    Calling it again with the same `state` resumes from the saved progress
    and takes in only files not yet processed.
    """
    # A pattern matches single files and tables stored as folders of part files alike.
    source = os.path.join(fact_folder, f"{{{file_glob}}}")
    schema = spark.read.parquet(source).select(*model.FACT_COLUMNS).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).select(*model.FACT_COLUMNS)
    query = (
        stream.writeStream.foreachBatch(SalesStateUpdater(state, dims, schema))
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


def deduplicated(spark: SparkSession, state: StreamState) -> DataFrame:
    return spark.read.parquet(state.path("dedup")).select(*model.FACT_COLUMNS)


def daily_revenue(spark: SparkSession, state: StreamState) -> DataFrame:
    return spark.read.parquet(state.path("daily")).select(
        F.col("order_date").cast("date"), "daily_revenue", "daily_profit", "quantity_sold",
        "number_of_orders", "number_of_customers")


def customer_state(spark: SparkSession, state: StreamState) -> DataFrame:
    """Lifetime figures and RFM segment, recency measured to the stream's latest order date."""
    figures = _read_or_empty(spark, state.path("customers"), CUSTOMER_LEDGER_SCHEMA).groupBy("customer_key").agg(
        F.sum("total_orders").alias("total_orders"), F.when(F.sum("valued") > 0, F.sum("lifetime_value")).cast(MONEY).alias("lifetime_value"),
        F.min("first_purchase_date").alias("first_purchase_date"), F.max("last_purchase_date").alias("last_purchase_date"))
    as_of = figures.agg(F.max("last_purchase_date")).first()[0]
    with_recency = figures.withColumn(
        "days_since_last_purchase", F.datediff(F.lit(as_of).cast("date"), F.col("last_purchase_date")))
    scored = with_recency.withColumns(customers.rfm_score_columns()).withColumn(
        "customer_segment", customers.segment_expr())
    return scored.select("customer_key", "total_orders", "lifetime_value", "first_purchase_date",
                         "last_purchase_date", "days_since_last_purchase", "customer_segment")


def quality_counts(spark: SparkSession, state: StreamState, dims: SalesTables) -> DataFrame:
    """Running data-quality counters over everything the stream has taken in."""
    dedup = deduplicated(spark, state)
    rows_read = spark.read.parquet(state.path("rows_read")).agg(F.sum("rows").alias("rows_read"))
    tables = dims.by_name()
    tables[model.FACT] = dedup
    checks = [c for c in model.FOREIGN_KEYS if c[1] == model.FACT]
    orphans = quality.orphan_report(tables, checks).groupBy().pivot(
        "check_name", [c[0] for c in checks]).agg(F.first("orphan_keys"))
    ranges = quality.range_report(dedup)
    distinct_keys = dedup.agg(F.count(F.lit(1)).alias("distinct_keys"))
    # Four one-row aggregates, combined on their single row.
    one = F.lit(1)
    combined = (rows_read.withColumn("_one", one)
                .join(distinct_keys.withColumn("_one", one), "_one")
                .join(ranges.withColumn("_one", one), "_one")
                .join(orphans.withColumn("_one", one), "_one"))
    return combined.select(
        F.col("rows_read").cast("long"),
        (F.col("rows_read") - F.col("distinct_keys")).cast("long").alias("duplicate_rows"),
        "negative_quantity", "negative_list_price", "negative_product_cost",
        F.coalesce(F.col("fact_product"), F.lit(0)).cast("long").alias("orphan_product_keys"),
        F.coalesce(F.col("fact_customer"), F.lit(0)).cast("long").alias("orphan_customer_keys"),
        F.coalesce(F.col("fact_date"), F.lit(0)).cast("long").alias("orphan_date_keys"),
    )
