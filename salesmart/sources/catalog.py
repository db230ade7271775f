"""Layered storage in Spark's catalog: one database per layer, Parquet tables.

Every write replaces the table's rows and schema.  A table is never
overwritten from a plan that reads it: jobs read the layer below.
Each write goes to a new folder under the warehouse, and the table then points
to it, so runs that overlap never touch each other's files.
`remove_replaced_versions` deletes the folders that this application has replaced.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.session import COMPRESSION, delete_own_folder, write_buckets


@dataclass
class _Version:
    """One write of a table or of the rows behind a view."""

    layer: str
    name: str
    replaced_at: float | None = None


_registering = threading.Lock()
#: Folders that this application has written and not deleted.
_versions: dict[str, _Version] = {}


def _register(folder: str, layer: str, name: str) -> None:
    """Note that `layer.name` now reads `folder` and no longer its earlier versions."""
    for version in _versions.values():
        if (version.layer, version.name) == (layer, name) and version.replaced_at is None:
            version.replaced_at = time.time()
    _versions[folder] = _Version(layer, name)


def create_layer(spark: SparkSession, layer: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def table_location(spark: SparkSession, layer: str, name: str) -> str:
    """A new folder for one write of a layer table: `<warehouse>/<layer>.db/<name>-<unique>`."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{layer}.db/{name}-{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    layer: str,
    name: str,
    partition_by: list[str] | None = None,
    file_format: str = "parquet",
    together: tuple[str, ...] = (),
    hidden: tuple[str, ...] = (),
) -> DataFrame:
    """Create the layer if missing, replace `layer.name` with `df`, and return the stored table.

    The rows go to a new folder before the catalog entry is replaced, so readers
    of an earlier version keep their files until `remove_replaced_versions`.
    Rows that agree in the columns `together` are stored in the same bucket of
    Parquet files.  `hidden` columns are in the files and in the frame returned,
    but not in the table.
    """
    spark = df.sparkSession
    create_layer(spark, layer)
    location = table_location(spark, layer, name)
    qualified = f"`{layer}`.`{name}`"
    if together:
        stored = write_buckets(df, location, together)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema if f.name not in hidden)
        with _registering:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet LOCATION '{location}'")
            _register(location, layer, name)
        return stored
    writer = df.write.mode("errorifexists").format(file_format)
    if file_format == "parquet":
        writer = writer.option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    with _registering:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING {file_format} LOCATION '{location}'")
        if partition_by:
            spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        _register(location, layer, name)
    return spark.read.format(file_format).load(location)


def write_tables(frames: dict[str, DataFrame], layer: str, parallel_jobs: int = 4) -> dict[str, DataFrame]:
    """Write independent tables of one layer as concurrent Spark jobs.

    Each table is its own job; running a few at once keeps the cluster busy
    while small tables commit.  Returns the stored tables by name.
    """
    if not frames:
        return {}
    spark = next(iter(frames.values())).sparkSession
    create_layer(spark, layer)
    with ThreadPoolExecutor(max_workers=min(parallel_jobs, len(frames))) as pool:
        # Each thread works in the caller's context, so that its temporary results are known there.
        futures = {name: pool.submit(copy_context().run, write_table, df, layer, name) for name, df in frames.items()}
        return {name: future.result() for name, future in futures.items()}


def read_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    return spark.table(f"`{layer}`.`{name}`")


def _in_parallel(task, frames: dict[str, DataFrame], layer: str, parallel_jobs: int) -> None:
    with ThreadPoolExecutor(max_workers=min(parallel_jobs, len(frames))) as pool:
        for done in [pool.submit(copy_context().run, task, df, layer, name) for name, df in frames.items()]:
            done.result()


def _rows_of(view: str) -> str:
    return f"{view}_rows"


def _store_view_rows(df: DataFrame, layer: str, name: str) -> None:
    spark = df.sparkSession
    location = table_location(spark, layer, _rows_of(name))
    df.write.mode("errorifexists").parquet(location, compression=COMPRESSION)
    # A view that names the folder itself: other sessions remember where a table's files lie, but look up a view each time.
    with _registering:
        spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{_rows_of(name)}` AS SELECT * FROM parquet.`{location}`")
        _register(location, layer, _rows_of(name))


def refresh_view_rows(frames: dict[str, DataFrame], layer: str = "reporting", parallel_jobs: int = 4) -> None:
    """Store the rows of each frame and switch the published view of that name to them, in all sessions."""
    if frames:
        create_layer(next(iter(frames.values())).sparkSession, layer)
        _in_parallel(_store_view_rows, frames, layer, parallel_jobs)


def publish_views(frames: dict[str, DataFrame], layer: str = "reporting", parallel_jobs: int = 4) -> list[str]:
    """Store the rows of each frame and create or replace a catalog view of that name over them.

    The views stand in the current database and outlast the session where the
    catalog does.  `refresh_view_rows` gives them new rows without publishing
    them again.  Returns the names that the catalog now lists.
    """
    if not frames:
        return []
    refresh_view_rows(frames, layer, parallel_jobs)
    spark = next(iter(frames.values())).sparkSession
    for name in frames:
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM `{layer}`.`{_rows_of(name)}`")
    published = {t.name for t in spark.catalog.listTables() if t.tableType == "VIEW"}
    return [name for name in frames if name in published]


def _definition(spark: SparkSession, layer: str, name: str) -> str:
    """What the catalog says about a table or view, its folder included; empty if there is none."""
    if not spark.catalog.tableExists(f"`{layer}`.`{name}`"):
        return ""
    return "\n".join(r.data_type or "" for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{layer}`.`{name}`").collect())


def remove_replaced_versions(spark: SparkSession, layers: Iterable[str], keep_minutes: float = 0) -> int:
    """Delete what this application stored in `layers` and no table or view there reads any more.

    Versions replaced less than `keep_minutes` ago stay, so that running readers
    can finish.  Only folders that this application wrote are deleted: those of
    other applications stay, also if nothing reads them.  Returns how many went.
    """
    layers = set(layers)
    with _registering:
        own = {folder: v for folder, v in _versions.items() if v.layer in layers}
        definitions = {key: _definition(spark, *key) for key in {(v.layer, v.name) for v in own.values()}}
        now, removed = time.time(), 0
        for folder, version in own.items():
            if folder.rsplit("/", 1)[1] in definitions[version.layer, version.name]:
                continue
            # Another application may have replaced it; then its age counts from here.
            version.replaced_at = version.replaced_at or now
            if now - version.replaced_at >= keep_minutes * 60:
                delete_own_folder(spark, folder)
                del _versions[folder]
                removed += 1
    return removed


def stored_versions(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """All rows in the files of every stored version of a table, without columns, for counting."""
    every = table_location(spark, layer, name).rsplit("-", 1)[0]
    return spark.read.schema(StructType([])).parquet(f"{every}-*")


def table_row_counts(spark: SparkSession, tables: list[tuple[str, str]], layer_column: str = "layer",
                     name_column: str = "name") -> DataFrame:
    """(layer, name, row_count) of stored tables, one count aggregate each."""
    frames = [
        read_table(spark, layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias(layer_column), F.lit(name).alias(name_column), "row_count"
        )
        for layer, name in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
