"""Analysis jobs over the panel's changes: features in a date range, the analysis report and the baseline backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import HEADLINE_LEVELS, TARGET
from panelcast.operators import features as feat
from panelcast.operators import stats
from panelcast.operators.columns import filter_date_range
from panelcast.plans.common import load_panel

START, END = "2019-01-01", "2023-12-01"
VIEW_LEVELS = ("overall_index", "food_and_beverage", "non_food_and_services", "wholesale_price_index", "broad_money_m2", "indian_cpi")


def view_features(panel: DataFrame) -> DataFrame:
    """The analysis pages' ten columns over a panel's whole history: changes, a lag and rolling terms, filled per series."""
    moms = [f"{c}_mom" for c in VIEW_LEVELS]
    df = panel.withColumns({**feat.change_columns(VIEW_LEVELS), **feat.change_columns(["overall_index"], mom=False, yoy=True)})
    df = df.withColumns(
        {
            **feat.lag_columns([TARGET], [12]),
            f"{TARGET}_ma6": feat.rolling_mean_expr(TARGET, 6),
            f"{TARGET}_vol6": feat.rolling_std_expr(TARGET, 6),
        }
    )
    cols = [moms[0], "overall_index_yoy", *moms[1:], f"{TARGET}_lag_12", f"{TARGET}_ma6", f"{TARGET}_vol6"]
    return feat.fill_forward_backward(df.select("series_id", "date", *cols), cols)


def features_in_date_range(spark: SparkSession, base_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Changes, lags and rolling terms of the whole history, cut to the dates ``start`` to ``end`` at the very end."""
    return filter_date_range(view_features(load_panel(spark, base_dir, value_cols=VIEW_LEVELS, carry_cols=())), start, end)


def analysis_page_report(spark: SparkSession, base_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Summary statistics, correlations and calendar patterns of the headline changes per series in a date range."""
    names = [f"{c}_mom" for c in HEADLINE_LEVELS]
    df = feat.with_changes(load_panel(spark, base_dir, value_cols=HEADLINE_LEVELS, carry_cols=()), HEADLINE_LEVELS)
    df = filter_date_range(feat.fill_forward_backward(df.select("series_id", "date", *names), names), start, end)
    out = ["series_id", "section", "variable", "item", "value"]

    items = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    summary = stats.describe(stats.to_long(df, ["series_id"], names, "variable"), ["series_id", "variable"])
    summary = stats.to_long(summary, ["series_id", "variable"], items, "item").withColumn("section", F.lit("summary"))

    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    wide = df.groupBy("series_id").agg(*[stats.pearson(F.col(a), F.col(b)).alias(f"{a}|{b}") for a, b in pairs])
    cells = [(a, b, f"{a}|{b}") for a, b in pairs] + [(b, a, f"{a}|{b}") for a, b in pairs if a != b]
    correlation = wide.select(
        "series_id", F.lit("correlation").alias("section"),
        F.inline(F.array(*[F.struct(F.lit(a).alias("variable"), F.lit(b).alias("item"), F.col(c).alias("value")) for a, b, c in cells])),
    )

    periods = {"monthly": F.month("date"), "quarterly": F.quarter("date"), "yearly": F.year("date")}
    dated = df.select(
        "series_id", TARGET,
        F.inline(F.array(*[F.struct(F.lit(s).alias("section"), p.cast("string").alias("item")) for s, p in periods.items()])),
    )
    profile = dated.groupBy("series_id", "section", "item").agg(F.avg(TARGET).alias("mean"), F.stddev_samp(TARGET).alias("std"))
    mean = F.struct("section", F.col("mean").alias("value"))
    volatility = F.struct(F.lit("monthly_volatility").alias("section"), F.col("std").alias("value"))
    profile = profile.select(
        "series_id", F.lit(TARGET).alias("variable"), "item",
        F.inline(F.when(F.col("section") == "monthly", F.array(mean, volatility)).otherwise(F.array(mean))),
    )
    return summary.select(out).unionByName(correlation.select(out)).unionByName(profile.select(out))


def baseline_backtest(spark: SparkSession, base_dir: str, horizon: int = 12) -> DataFrame:
    """Errors of the naive, seasonal naive and mean forecasts from every month of every series, per step.

    Seen from the month forecast, an origin ``h`` rows earlier is a lag of
    ``h`` rows, so every pair comes from one pass of lags over the series.
    """
    df = feat.with_changes(load_panel(spark, base_dir, value_cols=["overall_index"], carry_cols=()), ["overall_index"])
    df = df.withColumn("mean", F.avg(TARGET).over(feat.running_window()))
    w, steps = feat.ordered_window(), range(1, horizon + 1)
    lags = {f"{c}_{h}": F.lag(c, h).over(w) for c in (TARGET, "mean") for h in {*steps, 12}}
    df = df.withColumns(lags)
    pairs = []
    for h in steps:
        for model, forecast in (("naive", f"{TARGET}_{h}"), ("seasonal_naive", f"{TARGET}_12"), ("mean", f"mean_{h}")):
            pairs.append(F.struct(F.lit(model).alias("model"), F.lit(h).alias("step"), (F.col(TARGET) - F.col(forecast)).alias("e")))
    e = F.col("e")
    return df.select("series_id", F.inline(F.array(*pairs))).where(e.isNotNull()).groupBy("series_id", "model", "step").agg(
        F.count("*").alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias")
    )
