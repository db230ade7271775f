"""Workbook files taken in as they land, each path once, surviving restarts.

Each micro-batch keeps only paths never taken in before, decodes their
sheets on the executors, opening each workbook once, and appends the decoded
rows to a store partitioned by batch id.  Replaying a batch after a failure
rewrites the same partitions, and the stream checkpoint makes a restarted
query resume from the saved progress, so no file is lost or counted twice.
The stored rows are the raw tables in a fixed long form; `landed_tables`
types them exactly as the batch ingestion does.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir
from salesmart.sources import workbook


class WorkbookIngester:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _append(self, df: DataFrame, name: str, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path(name)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.select("path", "content").dropDuplicates(["path"])
        try:
            seen = spark.read.parquet(self.path("paths")).where(F.col("batch_id") != batch_id).select("path")
            files = files.join(seen, "path", "left_anti")
        except AnalysisException:
            pass
        staged = self.path(f"_staging/{batch_id}-{uuid.uuid4().hex}")
        files.write.mode("overwrite").parquet(staged)
        files = spark.read.parquet(staged)
        self._append(files.select("path"), "paths", batch_id)
        self._append(workbook.decode_workbooks(files), "sheets", batch_id)


def run_workbook_stream(spark: SparkSession, folder: str, root: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> str:
    """Take in every workbook-file table available in `folder` and stop; rerun to resume."""
    # A pattern matches single files and tables stored as folders of part files alike.
    source = os.path.join(folder, f"{{{file_glob}}}")
    schema = spark.read.parquet(source).select("path", "content").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source).select("path", "content").writeStream
        .foreachBatch(WorkbookIngester(root))
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return root


def new_root(spark: SparkSession) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/workbook-stream-{uuid.uuid4().hex}"


def landed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The raw tables taken in so far, typed as batch ingestion types them."""
    return workbook.typed_tables(spark.read.parquet(WorkbookIngester(root).path("sheets")))


def ingestion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per table name: rows taken in, and the number of distinct paths taken in."""
    ingester = WorkbookIngester(root)
    counts = (spark.read.parquet(ingester.path("sheets")).groupBy(F.lower("sheet_name").alias("table_name"))
              .agg(F.count_if(F.col("row_number") > 1).alias("row_count")))
    files = spark.read.parquet(ingester.path("paths")).agg(F.count_distinct("path").alias("files_ingested"))
    # files_ingested is one value for the whole stream; attach it on a constant key.
    return counts.withColumn("_one", F.lit(1)).join(files.withColumn("_one", F.lit(1)), "_one").drop("_one")
