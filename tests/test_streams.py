"""The streamed state equals batch results, however the stream is split or restarted."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesmart.operators import cleanse, customers
from salesmart.operators.together import PART
from salesmart.operators.unify import unify_lines
from salesmart.sources.tables import read_sales_tables
from salesmart.streaming import sales_stream
from tests.sql_compare import normalise


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def split_source(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    table = pq.read_table(os.path.join(source, "factsalestable.parquet"))
    # A repeated key with a smaller quantity arrives last, after its first copy.
    first = table.slice(0, 1).to_pylist()[0]
    smaller = dict(first, OrderQuantity=(first["OrderQuantity"] or 1) - 5)
    import pyarrow as pa
    late = pa.Table.from_pylist([smaller], schema=table.schema)
    parts = [table.slice(i * 2000, 2000) for i in range(5)] + [late]
    folder = tempfile.mkdtemp(prefix="sales-stream-source-")
    return source, folder, parts


def test_resumed_stream_equals_batch(spark, split_source):
    source, folder, parts = split_source
    dims = read_sales_tables(spark, source)
    state = sales_stream.new_state(spark)
    for i, part in enumerate(parts[:3]):
        pq.write_table(part, os.path.join(folder, f"part-{i:03d}.parquet"))
    sales_stream.run_sales_stream(spark, folder, dims, state, file_glob="part-*.parquet", max_files_per_trigger=1)
    for i, part in enumerate(parts[3:], start=3):
        pq.write_table(part, os.path.join(folder, f"part-{i:03d}.parquet"))
    sales_stream.run_sales_stream(spark, folder, dims, state, file_glob="part-*.parquet", max_files_per_trigger=2)
    # Nothing new: a third run changes nothing.
    sales_stream.run_sales_stream(spark, folder, dims, state, file_glob="part-*.parquet")

    fact = spark.read.parquet(os.path.join(folder, "part-*.parquet"))
    batch_tables = dims.__class__(**{**dims.__dict__, "fact": fact})
    expected_dedup = cleanse.deduplicate_sales(fact)
    assert _rows(sales_stream.deduplicated(spark, state)) == _rows(expected_dedup)

    unified = unify_lines(batch_tables)
    expected_daily = unified.groupBy("order_date").agg(
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast("decimal(38,2)"),
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast("decimal(38,2)"),
        F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("long"),
        F.count_distinct("order_number"), F.count_distinct("customer_key"))
    assert _rows(sales_stream.daily_revenue(spark, state)) == _rows(expected_daily)

    metrics = customers.score_customers(customers.customer_metrics(unified))
    expected_customers = metrics.select("customer_key", "total_orders", "lifetime_value", "first_purchase_date",
                                        "last_purchase_date", "days_since_last_purchase", "customer_segment")
    assert _rows(sales_stream.customer_state(spark, state)) == _rows(expected_customers)

    counts = sales_stream.quality_counts(spark, state, dims).first()
    assert counts.rows_read == fact.count()
    assert counts.duplicate_rows == fact.count() - expected_dedup.count()


def test_odd_rows_streamed_in_shuffled_batches(spark, data_dir):
    source = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(source):
        source = os.path.join(data_dir, "odd")
    if not os.path.isdir(source):
        pytest.skip("no table copy with odd rows next to the scale folders")
    import random
    table = pq.read_table(os.path.join(source, "factsalestable.parquet"))
    order = list(range(table.num_rows))
    random.Random(5).shuffle(order)
    shuffled = table.take(order)
    folder = tempfile.mkdtemp(prefix="sales-stream-odd-")
    step = shuffled.num_rows // 4 + 1
    for i in range(4):
        pq.write_table(shuffled.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    dims = read_sales_tables(spark, source)
    state = sales_stream.new_state(spark)
    sales_stream.run_sales_stream(spark, folder, dims, state, file_glob="part-*.parquet", max_files_per_trigger=1)
    fact = spark.read.parquet(os.path.join(folder, "part-*.parquet"))
    unified = unify_lines(dims.__class__(**{**dims.__dict__, "fact": fact}))
    assert _rows(sales_stream.deduplicated(spark, state)) == _rows(cleanse.deduplicate_sales(fact))
    metrics = customers.score_customers(customers.customer_metrics(unified))
    expected = metrics.select("customer_key", "total_orders", "lifetime_value", "first_purchase_date",
                              "last_purchase_date", "days_since_last_purchase", "customer_segment")
    assert _rows(sales_stream.customer_state(spark, state)) == _rows(expected)


def test_a_stop_after_any_write_changes_nothing(spark, data_dir, monkeypatch):
    from pyspark.sql import DataFrameWriter
    source = os.path.join(data_dir, "sf0.001")
    dims = read_sales_tables(spark, source)
    fact = dims.fact.select(*[c for c in dims.fact.columns]).orderBy("OrderDateKey", "OrderNumber", "ProductKey").limit(90)
    fact = spark.createDataFrame(fact.collect(), dims.fact.schema)
    state = sales_stream.new_state(spark)
    update = sales_stream.SalesStateUpdater(state, dims, fact.schema)
    write, left = DataFrameWriter.parquet, [0]

    def stopping(self, *args, **kwargs):
        write(self, *args, **kwargs)
        left[0] -= 1
        if left[0] == 0:
            raise InterruptedError

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    stops = 0
    for batch_id in range(8):
        # Every row comes in two batches, the second time with a smaller quantity that replaces the first.
        part = fact.filter(F.pmod(F.xxhash64("OrderNumber"), F.lit(9)).isin(batch_id, (batch_id + 1) % 9)).withColumn("OrderQuantity", F.col("OrderQuantity") - batch_id)
        left[0] = batch_id + 1
        try:
            update(part, batch_id)
        except InterruptedError:
            stops += 1
            update(part, batch_id)
    assert stops == 8
    kept = sales_stream.deduplicated(spark, state)
    metrics = customers.customer_metrics(unify_lines(dims.__class__(**{**dims.__dict__, "fact": kept})))
    columns = ["customer_key", "total_orders", "lifetime_value", "first_purchase_date", "last_purchase_date", "days_since_last_purchase"]
    assert _rows(sales_stream.customer_state(spark, state).select(*columns)) == _rows(metrics.select(*columns))


def test_new_lines_are_joined_to_customers_where_they_are_stored(spark, data_dir, monkeypatch):
    source = os.path.join(data_dir, "sf0.001")
    joined, join = [], sales_stream.join_dimensions

    def spy(rows, *args):
        joined.append((PART in rows.columns, rows.isEmpty()))
        return join(rows, *args)

    monkeypatch.setattr(sales_stream, "join_dimensions", spy)
    sales_stream.run_sales_stream(spark, source, read_sales_tables(spark, source), sales_stream.new_state(spark), file_glob="factsalestable.parquet")
    assert [by_customer for by_customer, empty in joined if not empty] == [True, True]
