"""Helpers to compare a Spark result with DuckDB SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every Parquet table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v.quantize(decimal.Decimal("0.01")) else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(cols: list[str], rows: list[tuple]) -> Counter:
    order = sorted(range(len(cols)), key=lambda i: cols[i])
    return Counter(tuple(_norm(r[i]) for i in order) for r in rows)


def assert_same_rows(spark_df, sql: str, folder: str) -> int:
    """Assert that a Spark DataFrame and DuckDB SQL give the same multiset of rows."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    a = normalized(s_cols, s_rows)
    b = normalized(d_cols, d_rows)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_sql = list((b - a).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} Spark rows vs {sum(b.values())} SQL rows;\n"
            f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
        )
    return sum(a.values())
