"""Helpers for comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

LANDED_TABLES = [
    "trips_raw",
    "trip_csv_lines",
    "archive_members",
    "station_status_raw",
    "weather_data",
    "predict_requests",
    "run_metrics",
]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    """A comparable form: datetimes as UTC wall-clock text, NaN and NaT as None, arrays as tuples."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.generic):
        return _norm_value(v.item())
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> str:
    parts = []
    for x in row:
        if isinstance(x, bool):
            x = int(x)
        if isinstance(x, (int, float)):
            parts.append((False, "n", round(float(x), 4)))
        else:
            parts.append((x is None, type(x).__name__, x))
    return repr(parts)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare(spark_df: pd.DataFrame, sql_df: pd.DataFrame, rel: float = 1e-6) -> list[str]:
    """Differences between two results as multisets of rows (empty when equal)."""
    problems = []
    cols = list(spark_df.columns)
    if sorted(cols) != sorted(sql_df.columns):
        return [f"columns differ: {cols} vs {list(sql_df.columns)}"]
    if len(spark_df) != len(sql_df):
        problems.append(f"row count {len(spark_df)} vs {len(sql_df)}")
    a, b = normalized_rows(spark_df, cols), normalized_rows(sql_df, cols)
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y, rel):
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) > 5:
                break
    return problems
