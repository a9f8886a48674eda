"""Comparison helpers for query results."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from starmart.schemas import RAW_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in [*RAW_TABLES, "title_dump_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    """One comparable form per value: NULLs as None, integral numbers as int, floats to 9 digits."""
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return int(v) if v.is_integer() else float(f"{v:.9g}")
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples of normalized values, for order-insensitive comparison."""
    rows = [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e)
    for ra, re_ in zip(a, e):
        assert ra == re_
