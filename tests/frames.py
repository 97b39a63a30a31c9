"""Comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    """Plain Python value: NaN, NA and None are missing, dates become midnight datetimes."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _close(a, b, rel: float, abs_: float, digits: int | None = None) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_):
            return True
        # A value within float noise of a rounding halfway point may round either way:
        # then the two results are one unit of the last decimal apart.
        return digits is not None and math.isclose(abs(float(a) - float(b)), 10.0**-digits, rel_tol=1e-6)
    return a == b


def _sort_key(row: tuple, positions: list[int]) -> tuple:
    return tuple((row[i] is None, str(row[i])) for i in positions)


def assert_same_rows(
    got: pd.DataFrame,
    expected: pd.DataFrame,
    key: list[str],
    rel: float = 1e-9,
    abs_: float = 1e-9,
    rounded: dict[str, int] | None = None,
):
    """Same columns, same number of rows, and equal values row by row after sorting by ``key``.

    Floats compare within ``rel``/``abs_``; NULL and NaN are the same missing value.
    ``rounded`` names columns rounded to a number of decimals, where a halfway
    tie may go either way.
    """
    rounded = rounded or {}
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    cols = list(got.columns)
    positions = [cols.index(k) for k in key]
    g = sorted(rows_of(got, cols), key=lambda r: _sort_key(r, positions))
    e = sorted(rows_of(expected, cols), key=lambda r: _sort_key(r, positions))
    digits = [rounded.get(c) for c in cols]
    bad = [(a, b) for a, b in zip(g, e) if not all(_close(x, y, rel, abs_, d) for x, y, d in zip(a, b, digits))]
    assert not bad, f"{len(bad)} rows differ, first: got {bad[0][0]} expected {bad[0][1]}"
