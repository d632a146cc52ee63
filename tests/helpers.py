"""Comparing Spark results with DuckDB expected-result SQL as multisets of rows."""

from __future__ import annotations

import glob
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{folder}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return ("dec", value.normalize() if value == value else value)
    if isinstance(value, float):
        return ("num", round(value, 6))
    if isinstance(value, bool) or value is None:
        return ("val", value)
    if isinstance(value, int):
        return ("num", value)
    if isinstance(value, datetime):
        return ("ts", value.replace(tzinfo=None))
    if isinstance(value, date):
        return ("date", value)
    return ("val", value)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> list:
    return normalized(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> list:
    return normalized(con.execute(sql).fetchall())


def diff(left: list, right: list, limit: int = 5) -> str:
    from collections import Counter
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return f"only in Spark: {only_left}\nonly in the expected result: {only_right}"
