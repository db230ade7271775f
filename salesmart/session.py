"""Session helpers: the checkpoint folder used to cut long lineages, and the life of what is stored there."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a catalogue that fit on every executor, at 100 to 200 bytes each.
BROADCAST_ROWS = 1_000_000

#: Codec of stored rows: about a quarter smaller than Spark's default, and read by the same readers.
COMPRESSION = "zstd"

#: Metadata of a column: over how many tasks the rows were dealt by it.
TASKS = "tasks"

#: Folders written by `materialize` inside the innermost open `temporary_results` block.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary_results", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only if none is set.

    A cluster names a shared folder in `spark.checkpoint.dir`; that setting
    always wins.  Without it, a local session gets a fresh scratch folder and
    a cluster session a folder under the shared warehouse directory, never a
    machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-checkpoints-"))
    else:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints/{uuid.uuid4().hex}")
    return sc.getCheckpointDir()


def materialize(df, label: str = "frame", together: tuple[str, ...] = ()):
    """Write `df` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like `checkpoint()`, but runs the plan a single time
    and keeps the data columnar, so later readers prune columns and push
    filters into the scan.  Each call writes a new folder of its own; the
    write goes through Spark's commit protocol, so a lost executor only
    retries its tasks.  Rows that agree in the columns `together` are stored in
    the same bucket, and the result knows it: joins and groupings on these
    columns read them without another shuffle.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/salesmart-{label}-{uuid.uuid4().hex}"
    made = _temporary.get()
    if made is not None:
        made.append(path)
    if together:
        return write_buckets(df, path, together)
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)


def write_buckets(df: DataFrame, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Write `df` to `path` in buckets by `columns` and return a frame that knows them.

    Rows that were dealt by these columns before get a bucket for each task.
    """
    spark = df.sparkSession
    name = f"salesmart_{uuid.uuid4().hex}"
    dealt = [df.schema[c].metadata[TASKS] for c in columns if TASKS in df.schema[c].metadata]
    buckets = dealt[0] if dealt else int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Only tables can have buckets.  The entry goes once it is read; the files stay, as the path is named.
    df.write.bucketBy(buckets, *columns).option("path", path).option("compression", COMPRESSION).saveAsTable(name, format="parquet")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE `{name}`")


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Let joins send `df` to every executor if it has few enough `rows`; larger ones are joined as Spark sees fit.

    Spark alone cannot tell the size of a joined or grouped table beforehand and
    shuffles the other side, however large that is.
    """
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def delete_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this application wrote under a unique name of its own."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete what `materialize` writes inside this block when the block ends, also after an error.

    Results read from those folders must be stored or collected inside the
    block.  Results made outside it, or by other threads, are left alone.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in made:
            delete_own_folder(spark, folder)
