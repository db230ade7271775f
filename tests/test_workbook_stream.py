"""Workbook files streamed in batches, one listed twice, match batch ingestion."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from salesmart.sources import workbook
from salesmart.streaming import workbook_stream
from tests.xlsx_writer import workbook_bytes


def _book(i):
    return workbook_bytes([
        ("FactSalesTable", [["ProductKey", "List Price"], [i, 1.5], [i + 1, None], [i, 1.5]]),
        ("Notes", [["Note"]]),
    ])


def test_stream_takes_each_path_once(spark):
    folder = tempfile.mkdtemp(prefix="workbook-stream-source-")
    schema = pa.schema([("path", pa.string()), ("content", pa.binary())])
    batches = [[("/in/a.xlsx", _book(1)), ("/in/b.xlsx", _book(2))],
               [("/in/c.xlsx", _book(3)), ("/in/a.xlsx", _book(1))],
               [("/in/c.xlsx", _book(3))]]
    root = workbook_stream.new_root(spark)
    for i, rows in enumerate(batches):
        table = pa.Table.from_pylist([{"path": p, "content": c} for p, c in rows], schema=schema)
        pq.write_table(table, os.path.join(folder, f"files-{i}.parquet"))
        workbook_stream.run_workbook_stream(spark, folder, root, file_glob="files-*.parquet",
                                            max_files_per_trigger=1)
    got = {r.table_name: (r.row_count, r.files_ingested)
           for r in workbook_stream.ingestion_counts(spark, root).collect()}
    distinct = spark.createDataFrame([(p, c) for p, c in dict(sum(batches, [])).items()],
                                     "path string, content binary")
    expected = {name: df.count() for name, df in workbook.land_workbooks(distinct).items()}
    assert got == {name: (n, 3) for name, n in expected.items()}
    landed = workbook_stream.landed_tables(spark, root)
    assert landed["factsalestable"].count() == 9 and landed["notes"].count() == 0
