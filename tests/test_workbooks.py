"""Workbooks decoded on executors round-trip to the rows written into them."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.sources import workbook
from tests.xlsx_writer import workbook_bytes

FACT_HEADER = ["ProductKey", "OrderDateKey", "CustomerKey", "OrderNumber", "OrderQuantity",
               "List Price", "Product Cost", "Gender"]


def _fact_rows(seed: int) -> list[list]:
    rows = []
    for i in range(25):
        rows.append([100 + i % 4, 20210101 + i, 7 if i % 5 else None, f"SO{seed}{i // 3}",
                     (i % 6) - 1, 10 + i / 4, 3.5 if i % 7 else None,
                     None if i % 4 == 0 else (" F" if i % 2 else "Ménard")])
    rows.append(rows[0])
    return rows


@pytest.fixture(scope="module")
def files(spark):
    books = [
        ("/landing/a.xlsx", [("FactSalesTable", [FACT_HEADER] + _fact_rows(1)),
                             ("DimDateTable", [["DateKey", "FullDateAlternateKey", "CalendarYear"],
                                               [20210101, dt.date(2021, 1, 1), 2021],
                                               [20240229, dt.date(2024, 2, 29), 2024]]),
                             ("Notes", [["Note", "Owner"]])]),
        ("/landing/b.xlsx", [("DimDateTable", [["DateKey", "FullDateAlternateKey", "CalendarYear", "Extra"],
                                               [20220315, dt.date(2022, 3, 15), 2022, True]]),
                             ("FactSalesTable", [FACT_HEADER] + _fact_rows(2))]),
    ]
    rows = [(path, workbook_bytes(sheets)) for path, sheets in books]
    return spark.createDataFrame(rows, "path string, content binary")


def test_list_sheets(files):
    got = sorted(tuple(r) for r in workbook.list_sheets(files).collect())
    assert got == [("/landing/a.xlsx", 0, "FactSalesTable"), ("/landing/a.xlsx", 1, "DimDateTable"),
                   ("/landing/a.xlsx", 2, "Notes"), ("/landing/b.xlsx", 0, "DimDateTable"),
                   ("/landing/b.xlsx", 1, "FactSalesTable")]


def test_fact_sheet_round_trip(files):
    got = sorted(workbook.read_fact_sheet(files).collect(), key=lambda r: (r.OrderNumber, r.OrderDateKey, str(r)))
    expected = []
    for seed in (1, 2):
        for row in _fact_rows(seed):
            expected.append((row[0], row[1], row[2], row[3], row[4],
                             Decimal(str(row[5])).quantize(Decimal("0.01")),
                             None if row[6] is None else Decimal(str(row[6])).quantize(Decimal("0.01")),
                             row[7]))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_sheets_union_by_name_and_header_only_sheet(files):
    tables = workbook.land_workbooks(files)
    assert set(tables) == {"factsalestable", "dimdatetable", "notes"}
    assert tables["notes"].count() == 0 and tables["notes"].columns == ["Note", "Owner"]
    dates = tables["dimdatetable"]
    assert dates.columns == ["DateKey", "FullDateAlternateKey", "CalendarYear", "Extra"]
    rows = {r.DateKey: r for r in dates.collect()}
    assert rows[20240229].FullDateAlternateKey == dt.datetime(2024, 2, 29)
    assert rows[20210101].Extra is None and rows[20220315].Extra is True
    assert tables["factsalestable"].count() == 52
    assert "List_Price" in tables["factsalestable"].columns


def test_sheet_columns(files):
    got = {(r.sheet_name, r.header): (r.table_name, r.column_name, r.position)
           for r in workbook.sheet_columns(files).collect()}
    assert got[("FactSalesTable", "List Price")] == ("factsalestable", "List_Price", 5)
    assert got[("DimDateTable", "Extra")] == ("dimdatetable", "Extra", 3)


def test_serial_dates_in_both_systems():
    from salesmart.sources.xlsx import serial_to_timestamp
    assert serial_to_timestamp(59, False) == "1900-02-28 00:00:00"
    assert serial_to_timestamp(1, False) == "1900-01-01 00:00:00"
    assert serial_to_timestamp(61, False) == "1900-03-01 00:00:00"
    assert serial_to_timestamp(44197.5, False) == "2021-01-01 12:00:00"
    assert serial_to_timestamp(0, True) == "1904-01-01 00:00:00"


def test_landed_workbooks_match_a_direct_count(spark, data_dir):
    import io
    import os
    import re
    import zipfile
    source = os.path.join(data_dir, "sf0.001", "workbook_files.parquet")
    files = workbook.read_workbook_files(spark, source)
    expected = {}
    for row in files.collect():
        z = zipfile.ZipFile(io.BytesIO(row.content))
        book = z.read("xl/workbook.xml").decode()
        names = re.findall(r'<sheet name="([^"]+)"', book)
        for i, name in enumerate(names):
            part = z.read(f"xl/worksheets/sheet{i + 1}.xml").decode()
            expected[name.lower()] = expected.get(name.lower(), 0) + max(len(re.findall(r"<row[ >]", part)) - 1, 0)
    tables = workbook.land_workbooks(files)
    assert {n: t.count() for n, t in tables.items()} == expected


def test_normalize_names(spark):
    df = spark.createDataFrame([(1, 2.0)], "`List Price` long, `Product  Cost` double")
    assert workbook.normalize_names(df).columns == ["List_Price", "Product__Cost"]
    assert workbook.table_name("DimProductTable") == "dimproducttable"


def test_names_that_land_alike_keep_all_rows(spark):
    books = [("/landing/a.xlsx", [("Sales", [["List Price", "Item"], [1, "x"], [2, "y"]])]),
             ("/landing/b.xlsx", [("SALES", [["List_Price", "Item"], [3, "z"]])])]
    files = spark.createDataFrame([(path, workbook_bytes(sheets)) for path, sheets in books], "path string, content binary")
    tables = workbook.land_workbooks(files)
    assert list(tables) == ["sales"]
    assert tables["sales"].columns == ["List_Price", "Item"]
    assert sorted(map(tuple, tables["sales"].collect())) == [(1, "x"), (2, "y"), (3, "z")]


def test_row_one_is_the_header_even_if_it_is_missing(spark):
    # The second workbook, made up for the test, has no row 1.
    books = [("/landing/a.xlsx", [("Sales", [["Item", "Item"], ["x", "y"]])]), ("/landing/b.xlsx", [("Sales", [["Item"], ["z"], ["w"]]), ("Empty", [])])]
    rows = [(path, workbook_bytes(sheets)) for path, sheets in books]
    rows[1] = (rows[1][0], without_row_one(rows[1][1]))
    files = spark.createDataFrame(rows, "path string, content binary")
    tables = workbook.land_workbooks(files)
    assert sorted((r.Item for r in tables["sales"].collect()), key=str) == [None, None, "x"]
    assert tables["empty"].count() == 0
    assert [tuple(r) for r in workbook.sheet_columns(files).collect()] == [("Sales", "sales", "Item", "Item", 0)]


def without_row_one(content: bytes) -> bytes:
    import io
    import re
    import zipfile
    old, out = zipfile.ZipFile(io.BytesIO(content)), io.BytesIO()
    with zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            new.writestr(name, re.sub(rb'<row r="1">.*?</row>', b"", old.read(name)))
    return out.getvalue()


def test_each_workbook_gives_the_same_row_alone_and_with_others(spark, data_dir):
    import os

    from salesmart.operators import quality
    from salesmart.operators.unify import unify_lines
    from salesmart.plans.workbooks import unify_workbooks
    from salesmart.operators.cleanse import deduplicate_sales
    from salesmart.sources.tables import SalesTables
    files = workbook.read_workbook_files(spark, os.path.join(data_dir, "sf0.001", "workbook_files.parquet"))
    first = files.orderBy("path").limit(2)
    # The same keys once more under another path, and a workbook without any sales sheet.
    notes = spark.createDataFrame([("/made/up.xlsx", workbook_bytes([("Notes", [["Note"], ["x"]])]))], "path string, content binary")
    found = {r.path: tuple(r)[1:] for r in unify_workbooks(first.unionByName(first.withColumn("path", F.concat("path", F.lit("2")))).unionByName(notes)).collect()}
    assert found.pop("/made/up.xlsx") == (0, 0, None, None, True, True) and len(found) == 4
    assert spark.table("workbooks.unified_lines").select("path").distinct().count() == 4
    for row in first.collect():
        assert found[row.path] == found[row.path + "2"]
        one = files.filter(F.col("path") == row.path)
        tables = {n: t.drop("path") for n, t in workbook.sales_tables(workbook.decode_workbooks(one)).items()}
        facts = tables["factsalestable"].count()
        lines = unify_lines(SalesTables.from_mapping(tables))
        sums = lines.agg(F.count(F.lit(1)), F.sum("total_sales"), F.sum("gross_profit")).first()
        tables["factsalestable"] = deduplicate_sales(tables["factsalestable"])
        verdict = quality.quality_verdict(quality.orphan_report(tables), quality.range_report(tables["factsalestable"])).first()
        assert found[row.path] == (facts, *sums, *verdict)
