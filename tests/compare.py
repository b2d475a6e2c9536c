"""Helpers to compare a Spark result with a pandas result row by row."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str], digits: int = 6) -> list[tuple]:
    out = []
    for rec in pdf[cols].astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT
                                     or (x is not None and not isinstance(x, (list, dict)) and pd.isna(x)) else x,
                               digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    cols = list(expected.columns)
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(cols), (list(got.columns), cols)
    a, b = rows_of(got, cols, digits), rows_of(expected, cols, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)


def plan_of(df) -> str:
    """The physical plan of ``df`` as text."""
    return df._jdf.queryExecution().executedPlan().toString()
