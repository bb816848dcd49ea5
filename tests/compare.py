"""Helpers to compare Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

from shoplytics.sources.tables import table_path

RAW_TABLES = ("order_lines", "feed_files", "label_rules", "order_accounts")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    return con


def norm(v):
    """A comparable text form: numbers exact, doubles to 9 significant digits."""
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, decimal.Decimal)):
        return "{:f}".format(decimal.Decimal(v).normalize())
    if isinstance(v, float):
        return f"{v:.9g}"
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return str(v)


def rows_of(records) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in records]


def diff(spark_rows, duck_rows, ordered: bool, limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the difference."""
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if not ordered:
        a, b = sorted(a), sorted(b)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, reference {len(b)} rows; only spark: {only_a}; only reference: {only_b}"
