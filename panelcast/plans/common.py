"""Shared building blocks of the jobs: the clean panel and the forecast table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import INDICATORS
from panelcast.operators.panel import latest_release_panel
from panelcast.sources import read_forecasts, read_indicator_months


def load_panel(
    spark: SparkSession,
    base_dir: str,
    value_cols: Sequence[str] = INDICATORS,
    carry_cols: Sequence[str] = ("economy_code", "released_at", "record_id"),
    clean_values: bool = True,
) -> DataFrame:
    """The clean panel with only ``value_cols`` (and ``carry_cols``) read and kept."""
    raw = read_indicator_months(spark, base_dir)
    return latest_release_panel(raw, value_cols=value_cols, carry_cols=carry_cols, clean_values=clean_values)


# Price-index levels, for which a level of 0 is not a valid observation.
PRICE_LEVELS = ("overall_index", "food_and_beverage", "non_food_and_services", "wholesale_price_index", "indian_cpi")


def without_zero_prices(panel: DataFrame) -> DataFrame:
    """The panel with price-index levels of 0 set to NULL."""
    return panel.withColumns({c: F.when(F.col(c) != 0, F.col(c)) for c in PRICE_LEVELS if c in panel.columns})


FORECAST_KEY = ("series_id", "model", "target", "origin", "step")


def load_forecasts(spark: SparkSession, base_dir: str, where=None) -> DataFrame:
    """Member forecasts with exact repeated rows counted once.

    Rows that share the forecast key are copies, so one row per key is kept
    with a grouped ``any_value``: a partial aggregate that collapses copies
    before the shuffle.  A row filter ``where`` is applied before that
    (copies agree on every column, so this is the same as filtering after),
    which lets Parquet skip data and shrinks the shuffle.
    """
    fc = read_forecasts(spark, base_dir)
    if where is not None:
        fc = fc.where(where)
    rest = [c for c in fc.columns if c not in FORECAST_KEY]
    return fc.groupBy(*FORECAST_KEY).agg(*[F.any_value(c).alias(c) for c in rest])


def scored_filter():
    """Rows with both an actual and a prediction."""
    return F.col("actual").isNotNull() & F.col("prediction").isNotNull()
