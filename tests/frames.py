"""Comparison of a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ("indicator_months", "feed_cells", "model_forecasts", "indicator_catalog", "series_file_lines", "model_importances")


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the input tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(base_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert("UTC").dt.tz_localize(None)
    if s.dtype == object:
        sample = s.dropna()
        if len(sample) and isinstance(sample.iloc[0], dt.date) and not isinstance(sample.iloc[0], dt.datetime):
            return pd.to_datetime(s)
    if pd.api.types.is_datetime64_any_dtype(s):
        return pd.to_datetime(s)
    return s


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-6, atol: float = 1e-7) -> None:
    """Equal columns, equal keys (no key twice) and equal values within a float tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = actual.apply(_normalise)
    e = expected.apply(_normalise)
    assert not a.duplicated(keys).any(), "result repeats a key"
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    a = a.sort_values(keys, kind="mergesort").reset_index(drop=True)
    e = e.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv = x.astype("float64").to_numpy()
            yv = y.astype("float64").to_numpy()
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            if not ok.all():
                bad = np.where(~ok)[0][:5]
                raise AssertionError(f"column {c} differs at rows {bad.tolist()}: {xv[bad]} vs {yv[bad]}\n{a.iloc[bad][keys]}")
        else:
            xs = x.astype(object).where(x.notna(), None)
            ys = y.astype(object).where(y.notna(), None)
            neq = [i for i, (p, q) in enumerate(zip(xs, ys)) if not (p is None and q is None) and p != q]
            if neq:
                bad = neq[:5]
                raise AssertionError(f"column {c} differs at rows {bad}: {xs.iloc[bad].tolist()} vs {ys.iloc[bad].tolist()}")
