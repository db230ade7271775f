"""Compare a Spark result with a DuckDB evaluation of the same query in SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "factsalestable", "dimcustomertable", "dimdatetable", "dimregiontable", "dimproducttable",
    "dimproductsubcategorytable", "dimproductcategorytable", "lineitem", "orders", "part",
    "customer", "nation", "region",
)


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return format(v.quantize(Decimal("0.01")), "f")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, source_dir: str, sql: str, ordered: bool = False) -> list[str]:
    """Problems found; empty when both sides hold the same rows and columns."""
    problems = []
    cols, duck = duck_rows(source_dir, sql)
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
        return problems
    mine = [tuple(r) for r in spark_df.collect()]
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in mine]
        b = [tuple(_norm(v) for v in r) for r in duck]
        if a != b:
            problems.append(f"order or rows differ; first spark {a[:3]} sql {b[:3]}")
        return problems
    ca, cb = normalise(mine), normalise(duck)
    if ca != cb:
        only_a = list((ca - cb).elements())
        only_b = list((cb - ca).elements())
        problems.append(
            f"{len(only_a)} rows only in spark, {len(only_b)} only in sql; "
            f"e.g. spark {only_a[:2]} sql {only_b[:2]}"
        )
    return problems
