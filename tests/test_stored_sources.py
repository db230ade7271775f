"""Tables stored as folders of part files, and results that jobs store."""

import os

from salesmart import model
from salesmart.plans import jobs
from salesmart.sources.tables import read_sales_tables
from salesmart.streaming import sales_stream


def test_stream_reads_a_table_stored_as_a_folder(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    dims = read_sales_tables(spark, source)
    dims.fact.limit(400).repartition(3).write.parquet(str(tmp_path / f"{model.FACT}.parquet"))
    state = sales_stream.new_state(spark)
    sales_stream.run_sales_stream(spark, str(tmp_path), dims, state, file_glob=f"{model.FACT}.parquet")
    streamed = sales_stream.deduplicated(spark, state)
    expected = jobs.cleanse.deduplicate_sales(spark.read.parquet(str(tmp_path / f"{model.FACT}.parquet")))
    assert sorted(map(str, streamed.collect())) == sorted(map(str, expected.select(*streamed.columns).collect()))


def test_insight_report_stores_its_breakdowns(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    revenue = jobs.insight_report(spark, source).first().total_revenue
    for name in ("segment_performance", "category_performance"):
        stored = spark.table(f"insights.{name}")
        assert sorted(map(str, stored.collect())) == sorted(map(str, getattr(jobs, name)(spark, source).collect()))
    assert revenue is not None and spark.table("insights.top_cities").count() > 0
