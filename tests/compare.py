"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return 0.0 if v == 0 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), "" if x is None else str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows vs {len(e)} expected"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"{label}: row {i} differs\n  got      {x}\n  expected {y}"
