"""Comparing a Spark result with a reference SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.date)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=lambda t: json.dumps(t, default=str))


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda t: json.dumps(t, default=str))


def assert_same(df: DataFrame, base: str, sql: str) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows."""
    expected = duck(base, sql)
    assert list(df.columns) == list(expected.columns), (df.columns, list(expected.columns))
    got = rows_of_spark(df)
    want = rows_of_pandas(expected)
    if got != want:
        gs, ws = set(map(lambda t: json.dumps(t, default=str), got)), set(map(lambda t: json.dumps(t, default=str), want))
        only_got = sorted(gs - ws)[:5]
        only_want = sorted(ws - gs)[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only spark: {only_got}; only sql: {only_want}")
    return len(got)
