"""Helpers comparing a Spark result with DuckDB reference SQL or with expected rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["zones", "restaurants", "couriers", "order_events", "courier_pings", "legacy_pings",
          "feed_messages"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, (list, tuple)):
        return (1, str(list(v)))
    return (1, str(v))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    df = _normalise(df)
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_plain(v) for v in rec))
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def _plain(v):
    if isinstance(v, np.ndarray):
        return [_plain(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    ra, re_ = rows_of(actual), rows_of(expected)
    assert len(ra) == len(re_), f"row count {len(ra)} != {len(re_)}"
    for i, (x, y) in enumerate(zip(ra, re_)):
        if not all(_same(a, b) for a, b in zip(x, y)):
            raise AssertionError(f"row {i} differs:\n  spark {x}\n  sql   {y}")


def assert_matches_sql(result, sql: str, folder: str) -> None:
    """Compare a Spark DataFrame with DuckDB SQL over the tables in ``folder``."""
    expected = duck(folder).execute(sql).df()
    actual = result.toPandas()
    assert_frames_match(actual, expected)
