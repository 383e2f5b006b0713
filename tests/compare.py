"""Comparing a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "ticker_registry",
    "stocks",
    "vendor_bars",
    "raw_stock_data",
    "processed_stock_prices",
    "stock_analytics",
]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)
        except (TypeError, ValueError):
            return v
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "tolist") and not isinstance(v, (int, float, str, bool)):
        return tuple(v.tolist())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(pd.notna(df[columns]), None)
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def _key(row: tuple):
    return tuple((v is None, str(type(v)), str(v) if v is not None else "") for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Asserts that a Spark DataFrame and a pandas frame hold the same rows (as multisets).

    Floats are compared within a tolerance; rows are matched after sorting on the
    non-float columns and the rounded floats.
    """
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a, b = _rows(got, cols), _rows(expected, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs expected {len(b)}"

    def sort_key(r):
        return _key(tuple(round(v, 6) if isinstance(v, float) else v for v in r))

    a.sort(key=sort_key)
    b.sort(key=sort_key)
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)), f"rows differ:\n spark    {ra}\n expected {rb}"
    return len(a)
