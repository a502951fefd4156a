"""Data-quality checks of a panel: required columns, missing, infinite and constant values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns a job requires."""


def validate_columns(present: Iterable[str], required: Iterable[str]) -> None:
    """Fail when any ``required`` column is absent from ``present``."""
    have = set(present)
    missing = [c for c in required if c not in have]
    if missing:
        raise MissingColumnsError(f"required columns missing: {', '.join(missing)}")


def quality_report(panel: DataFrame, value_cols: Sequence[str], keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Per key and column: rows, missing (NULL or NaN), infinite, finite, constant flag, status.

    The columns are unpivoted into one long stream and counted with a single
    grouped aggregate (partial aggregation before the shuffle).
    """
    long = panel.unpivot(list(keys), list(value_cols), "indicator", "value")
    v = F.col("value")
    missing = v.isNull() | F.isnan(v)
    infinite = ~missing & (F.abs(v) == F.lit(float("inf")))
    finite_v = F.when(~missing & ~infinite, v)
    rep = long.groupBy(*keys, "indicator").agg(
        F.count("*").alias("n_rows"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(infinite).alias("n_infinite"),
        F.count(finite_v).alias("n_finite"),
        F.min(finite_v).alias("_lo"),
        F.max(finite_v).alias("_hi"),
    )
    is_constant = F.when(F.col("n_finite") > 0, F.col("_lo") == F.col("_hi"))
    status = (
        F.when(F.col("n_finite") == 0, "empty")
        .when((F.col("n_missing") > 0) | (F.col("n_infinite") > 0) | is_constant, "warning")
        .otherwise("ok")
    )
    return rep.select(
        *keys, "indicator", "n_rows", "n_missing", "n_infinite", "n_finite",
        is_constant.alias("is_constant"), status.alias("status"),
    )
