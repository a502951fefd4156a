"""Robust scaling fitted per series on training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def robust_scale_columns(df: DataFrame, cols: Sequence[str], fit_rows: Column, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Replace each column by ``(x − median)/IQR`` with median and IQR from the ``fit_rows`` of its key.

    Quartiles interpolate linearly; an IQR of 0 counts as 1.  The statistics
    are whole-key window aggregates, so they attach to every row (training and
    test alike) without a join, and a key with no training value scales to NULL.
    """
    w = Window.partitionBy(*keys)
    stats = {f"_q_{c}": F.percentile(F.when(fit_rows, F.col(c)), [0.25, 0.5, 0.75]).over(w) for c in cols}
    out = df.withColumns(stats)
    scaled = {}
    for c in cols:
        q = F.col(f"_q_{c}")
        iqr = q[2] - q[0]
        scaled[c] = (F.col(c) - q[1]) / F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)
    return out.withColumns(scaled).drop(*stats.keys())
