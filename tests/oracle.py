"""Compare a Spark job's rows with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype(np.int64).item()
    if isinstance(v, (np.datetime64,)):
        return v.astype("datetime64[us]").astype(np.int64).item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    if hasattr(v, "to_pydatetime"):
        return _norm(pd.Timestamp(v))
    import datetime as _dt
    if isinstance(v, _dt.datetime):
        return _norm(pd.Timestamp(v))
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _round(x):
    if isinstance(x, float):
        return round(x, 6)
    if isinstance(x, tuple):
        return tuple(_round(y) for y in x)
    return x


def _key(row):
    return repr(tuple(_round(x) for x in row))


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, base: str, tol: float = 1e-9) -> int:
    got = spark_df.toPandas()
    exp = duck(sql, base)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    g = sorted(rows(got), key=_key)
    e = sorted(rows(exp), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert _close(a, b, tol), f"\nspark : {a}\nduckdb: {b}"
    return len(g)
