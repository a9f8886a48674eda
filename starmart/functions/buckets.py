"""Labelling of numeric values by ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(c: Column | str, edges: Sequence[float], labels: Sequence[str],
              right_closed: bool = True) -> Column:
    """Label ``c`` by the interval of consecutive ``edges`` it falls in.

    With ``right_closed`` the intervals are (lo, hi]; otherwise [lo, hi).
    Values outside every interval, and NULL, get NULL. ``labels`` has one entry
    per interval. Use ``float('inf')`` for an open end.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        inside = (col > lo) & (col <= hi) if right_closed else (col >= lo) & (col < hi)
        expr = F.when(inside, F.lit(label)) if expr is None else expr.when(inside, F.lit(label))
    return expr


def utc_month(ts: str) -> Column:
    """First midnight of the UTC calendar month of a timestamp, whatever the session's time zone is."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))
    return F.timestamp_seconds(F.unix_date(F.trunc(day, "month")).cast("long") * 86400)
