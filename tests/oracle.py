"""Row-set comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ("image_files", "archives", "model_weights", "train_epochs", "bench_runs")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """Comparable plain value; null and NaN are one value, as pandas conflates them."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return v


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: repr(r))


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-9):
    """Return a list of mismatch descriptions (empty when equal as row sets)."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        common = [c for c in want.columns if c in got.columns]
    else:
        common = list(want.columns)
    a, b = _rows(got, common), _rows(want, common)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    mism = 0
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            mism += 1
            if mism <= 3:
                problems.append(f"row {x} != {y}")
    if mism:
        problems.append(f"{mism} differing rows")
    return problems
