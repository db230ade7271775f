"""Spreadsheet workbooks as Spark tables.

Workbook files arrive as rows of (path, content): either a Parquet table
of landed files or a folder read with the `binaryFile` source.  Every
decoding step runs in `mapInArrow` tasks, one file at a time, so the work
spreads across executors by file; only the sheet names, headers and the
per-column cell kinds (a few rows per sheet column) reach the driver to fix
each table's schema.

Same-named sheets of all workbooks form one table, matched by column
name; header spaces become underscores; an absent cell is NULL.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import model
from salesmart.session import materialize
from salesmart.sources import xlsx
from salesmart.sources.xlsx import Workbook

# The decoding functions travel to the executors by value, so tasks need
# neither an installed package nor a shipped archive.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_SCHEMA = "path string, sheet_index int, sheet_name string"
HEADER_SCHEMA = "path string, sheet_index int, sheet_name string, position int, header string"
ROW_SCHEMA = (
    "path string, sheet_index int, sheet_name string, row_number int, "
    "cells array<struct<header:string,kind:string,value:string>>"
)
_BATCH_ROWS = 8192


def read_workbook_files(spark: SparkSession, location: str) -> DataFrame:
    """(path, content) of every workbook: a Parquet file table or a folder of .xlsx files."""
    if location.rstrip("/").endswith(".parquet"):
        files = spark.read.parquet(location)
    else:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true")
            .load(location)
        )
    return files.select("path", "content")


def _spread(files: DataFrame) -> DataFrame:
    """Deal the workbooks over all tasks by path: decoding costs far more than moving them."""
    return files.repartition("path")


def normalize_name(header: str) -> str:
    """A column name from a header: each space becomes '_', case is kept."""
    return header.replace(" ", "_")


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column: each space becomes '_', case is kept."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def table_name(sheet_name: str) -> str:
    return sheet_name.lower()


def _headers(cells: dict[int, tuple[str, str]]) -> dict[int, str]:
    """Column position to header text; a repeated header keeps its first column."""
    first: dict[str, int] = {}
    for position in sorted(cells):
        first.setdefault(cells[position][1], position)
    return {position: text for text, position in first.items()}


def _header_map(book: Workbook, part: str) -> dict[int, str]:
    """The headers in row 1; none if the sheet has no row 1."""
    for number, cells in book.rows(part):
        return _headers(cells) if number == 1 else {}
    return {}


def _sheet_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"path": [], "sheet_index": [], "sheet_name": []}
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            for index, (name, _) in enumerate(Workbook(content).sheets):
                out["path"].append(path)
                out["sheet_index"].append(index)
                out["sheet_name"].append(name)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
            [("path", pa.string()), ("sheet_index", pa.int32()), ("sheet_name", pa.string())]))


def _header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("path", pa.string()), ("sheet_index", pa.int32()),
                        ("sheet_name", pa.string()), ("position", pa.int32()), ("header", pa.string())])
    for batch in batches:
        out = {f: [] for f in schema.names}
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            book = Workbook(content)
            for index, (name, part) in enumerate(book.sheets):
                for position, header in sorted(_header_map(book, part).items()):
                    for key, value in (("path", path), ("sheet_index", index), ("sheet_name", name),
                                       ("position", position), ("header", header)):
                        out[key].append(value)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


_CELL = pa.struct([("header", pa.string()), ("kind", pa.string()), ("value", pa.string())])
_ROW_ARROW = pa.schema([("path", pa.string()), ("sheet_index", pa.int32()), ("sheet_name", pa.string()),
                        ("row_number", pa.int32()), ("cells", pa.list_(_CELL))])


def _row_batches_for(sheet_name: str | None):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = {f: [] for f in _ROW_ARROW.names}

        def add(*values) -> None:
            for column, value in zip(out.values(), values):
                column.append(value)

        def flush():
            batch = pa.RecordBatch.from_pydict(out, schema=_ROW_ARROW)
            for values in out.values():
                values.clear()
            return batch

        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                book = Workbook(content)
                for index, (name, part) in enumerate(book.sheets):
                    if sheet_name is not None and name != sheet_name:
                        continue
                    headers = None
                    for number, cells in book.rows(part):
                        if headers is None:
                            headers = _headers(cells) if number == 1 else {}
                            add(path, index, name, 1, [{"header": h, "kind": "h", "value": str(p)} for p, h in headers.items()])
                        if number > 1:
                            add(path, index, name, number, [{"header": headers[p], "kind": k, "value": v}
                                                            for p, (k, v) in sorted(cells.items()) if p in headers])
                        if len(out["path"]) >= _BATCH_ROWS:
                            yield flush()
                    if headers is None:
                        add(path, index, name, 1, [])
        if out["path"]:
            yield flush()

    return rows


def list_sheets(files: DataFrame) -> DataFrame:
    """(path, sheet_index, sheet_name) for every sheet of every workbook."""
    return _spread(files).mapInArrow(_sheet_batches, SHEET_SCHEMA)


def sheet_headers(files: DataFrame) -> DataFrame:
    """(path, sheet_index, sheet_name, position, header) for every header cell."""
    return _spread(files).mapInArrow(_header_batches, HEADER_SCHEMA)


def decode_workbooks(files: DataFrame, sheet_name: str | None = None) -> DataFrame:
    """Everything in the named sheet, or in every sheet, from opening each workbook once.

    Each sheet has one row with row_number 1 that lists its headers, with their positions
    as values, and one row for each later row.  Cells without a header are left out.
    """
    return _spread(files).mapInArrow(_row_batches_for(sheet_name), ROW_SCHEMA)


def decoded_headers(decoded: DataFrame) -> DataFrame:
    """(path, sheet_name, position, header) of decoded workbooks."""
    return (decoded.where("row_number = 1").select("path", "sheet_name", F.explode("cells").alias("cell"))
            .select("path", "sheet_name", F.col("cell.value").cast("int").alias("position"), "cell.header"))


def sheet_rows(files: DataFrame, sheet_name: str | None = None) -> DataFrame:
    """One row per data row (row 2 on) of the named sheet, or of every sheet."""
    return decode_workbooks(files, sheet_name).where("row_number > 1")


def sheet_columns(files: DataFrame) -> DataFrame:
    """Distinct (sheet, header) with the landed table and column names and the
    header's position in the first workbook, by path, that has it."""
    headers = sheet_headers(files)
    return headers.groupBy("sheet_name", "header").agg(
        F.min_by("position", "path").alias("position")
    ).select(
        "sheet_name",
        F.lower("sheet_name").alias("table_name"),
        "header",
        F.regexp_replace("header", " ", "_").alias("column_name"),
        F.col("position").cast("int"),
    )


def _type_for(kinds: set[str]) -> T.DataType:
    if not kinds or kinds <= {"i"}:
        return T.LongType() if kinds else T.StringType()
    if kinds <= {"i", "n"}:
        return T.DoubleType()
    if kinds == {"d"}:
        return T.TimestampNTZType()
    if kinds == {"b"}:
        return T.BooleanType()
    return T.StringType()


def _typed(value, kind, data_type: T.DataType):
    """A cell's text as the column's type."""
    if isinstance(data_type, T.StringType):
        return value
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(kind == "i", value.cast(data_type)).otherwise(
            value.cast("decimal(38,10)").cast(data_type)
        )
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return value.cast(T.TimestampNTZType()).cast(data_type)
    return value.cast(data_type)


def typed_sheet(
    rows: DataFrame,
    headers: list[str],
    schema: T.StructType | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed table from decoded rows (`ROW_SCHEMA`) of one sheet name.

    Columns follow `headers`, named with spaces as underscores.  Without
    `schema`, each column's type is inferred from the kinds of its cells:
    whole numbers give bigint, other numbers double, date-styled numbers
    timestamp, booleans boolean, and anything mixed string.  With `schema`,
    columns are matched by their landed names and cast to it.  Headers that land
    under one name (`List Price` and `List_Price`) share one column.  `keep` names
    columns of `rows` to put first.  Without any header the table has one empty column.
    """
    landed: dict[str, list[str]] = {}
    for h in headers:
        landed.setdefault(normalize_name(h), []).append(h)
    cells = F.map_from_entries(
        F.transform("cells", lambda c: F.struct(c["header"], F.struct(c["kind"], c["value"])))
    )
    keyed = rows.select(*keep, cells.alias("_cells"))
    if schema is None:
        kinds = {}
        for r in (
            rows.select(F.explode("cells").alias("c"))
            .groupBy(F.col("c.header").alias("header")).agg(F.collect_set("c.kind").alias("kinds"))
            .collect()
        ):
            kinds[r["header"]] = set(r["kinds"])
        types = {name: _type_for(set().union(*(kinds.get(h, set()) for h in own))) for name, own in landed.items()}
    else:
        by_name = {f.name: f.dataType for f in schema.fields}
        types = {name: by_name.get(name, T.StringType()) for name in landed}
    columns = []
    for name, own in landed.items():
        cell = F.coalesce(*(F.col("_cells")[h] for h in own))
        columns.append(_typed(cell["value"], cell["kind"], types[name]).alias(name))
    out = keyed.select(*keep, *(columns or [F.lit(None).cast("string").alias("_no_header")]))
    if schema is not None:
        present = set(out.columns)
        out = out.select(*keep, *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ])
    return out


def ordered_headers(headers: DataFrame, sheet_name: str | None = None) -> dict[str, list[str]]:
    """Per sheet name, the union of its headers, first seen first (by path, then position).

    Gathers one small row per distinct (sheet, header) to the driver.
    """
    if sheet_name is not None:
        headers = headers.where(F.col("sheet_name") == sheet_name)
    firsts = headers.groupBy("sheet_name", "header").agg(
        F.min(F.struct("path", "position")).alias("first")).collect()
    by_sheet: dict[str, list] = {}
    for r in firsts:
        by_sheet.setdefault(r["sheet_name"], []).append((r["first"], r["header"]))
    return {name: [h for _, h in sorted(items)] for name, items in by_sheet.items()}


def read_sheet(
    files: DataFrame,
    sheet_name: str,
    schema: T.StructType | None = None,
    headers: list[str] | None = None,
) -> DataFrame:
    """One sheet of every workbook as one table (see `typed_sheet`)."""
    if headers is None:
        headers = ordered_headers(sheet_headers(files), sheet_name).get(sheet_name, [])
    return typed_sheet(sheet_rows(files, sheet_name), headers, schema)


#: The raw sales tables and their columns.
SHEET_COLUMNS = {
    model.FACT: "ProductKey long, OrderDateKey long, CustomerKey long, OrderNumber string, OrderQuantity long, "
                "List_Price decimal(18,2), Product_Cost decimal(18,2), Gender string",
    model.CUSTOMER: "CustomerKey long, GeographyKey long, CustomerName string, Gender string, MaritalStatus string",
    model.DATE: "DateKey long, FullDateAlternateKey timestamp_ntz, CalendarYear int, EnglishMonthName string",
    model.REGION: "GeographyKey long, City string, Region string, Country string",
    model.PRODUCT: "ProductKey long, ProductSubcategoryKey long, Product_Name string, Color string, "
                   "StandardCost decimal(18,2), ListPrice decimal(18,2)",
    model.SUBCATEGORY: "ProductSubcategoryKey long, ProductCategoryKey long, ProductSubcategoryName string",
    model.CATEGORY: "ProductCategoryKey long, ProductCategoryName string",
}


def read_fact_sheet(files: DataFrame) -> DataFrame:
    """The FactSalesTable sheets of all workbooks as one typed fact table."""
    return read_sheet(files, "FactSalesTable", T.StructType.fromDDL(SHEET_COLUMNS[model.FACT]))


def typed_tables(decoded: DataFrame) -> dict[str, DataFrame]:
    """Every sheet name of decoded workbooks as one table, keyed by lower-cased sheet name.

    Sheets whose names differ only in case form one table.  Sheet names and headers are
    gathered (one small row per sheet column); a header-only sheet still yields its
    (empty) table.
    """
    headers = ordered_headers(decoded_headers(decoded))
    sheets: dict[str, list[str]] = {}
    for name in sorted(r["sheet_name"] for r in decoded.where("row_number = 1").select("sheet_name").distinct().collect()):
        sheets.setdefault(table_name(name), []).append(name)
    rows = decoded.where("row_number > 1")
    return {table: typed_sheet(rows.where(F.col("sheet_name").isin(names)), list(dict.fromkeys(h for name in names for h in headers.get(name, []))))
            for table, names in sheets.items()}


def land_workbooks(files: DataFrame) -> dict[str, DataFrame]:
    """Decode all workbooks once and return their `typed_tables`."""
    return typed_tables(materialize(decode_workbooks(files), "decoded-workbooks"))


def sales_tables(decoded: DataFrame) -> dict[str, DataFrame]:
    """The seven raw sales tables of decoded workbooks with their column types, each row with its workbook's path.

    Other sheets are ignored, and a missing one gives no rows.
    """
    rows = decoded.where("row_number > 1")
    headers = [r.header for r in decoded_headers(decoded).select("header").distinct().collect()]
    return {table: typed_sheet(rows.where(F.lower("sheet_name") == table), sorted(headers), T.StructType.fromDDL(columns), keep=("path",))
            for table, columns in SHEET_COLUMNS.items()}
