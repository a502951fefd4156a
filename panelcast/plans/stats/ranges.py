"""Descriptions of any range of years from stored yearly summaries, and the screening of change columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import CHANGE_INDICATORS, HEADLINE_LEVELS, TARGET
from panelcast.operators import features as feat
from panelcast.operators import stats
from panelcast.plans.common import load_panel
from panelcast.session import table_folder
from panelcast.sources import write_table

# Entries of a quantile sketch: its rank error is then well below half a percent.
SKETCH_SIZE = 1600
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def yearly_summaries(rows: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Per ``keys``, variable and year: count, mean, squared deviations, extremes and a quantile sketch of the values."""
    long = stats.to_long(rows.withColumn("year", F.year("date")), [*keys, "year"], names, "variable").where(F.col("value").isNotNull())
    v = F.col("value")
    return long.groupBy(*keys, "variable", "year").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("squares"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.kll_sketch_agg_double(v, SKETCH_SIZE).alias("sketch"),
    )


def describe_ranges(years: DataFrame, keys: list[str]) -> DataFrame:
    """Merge yearly summaries into one description for every pair of first and last year."""
    keys = [*keys, "variable"]
    first, last = (years.select(*keys, F.col("year").alias(c)) for c in ("from_year", "to_year"))
    spans = first.join(last, keys).where("from_year <= to_year").join(years, keys).where("year BETWEEN from_year AND to_year")
    part = F.struct("count", "mean", "squares")
    merged = spans.groupBy(*keys, "from_year", "to_year").agg(
        F.sum("count").alias("count"), (F.sum(F.col("count") * F.col("mean")) / F.sum("count")).alias("mean"), F.collect_list(part).alias("parts"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    apart = F.aggregate("parts", F.lit(0.0), lambda s, p: s + p["squares"] + p["count"] * F.pow(p["mean"] - F.col("mean"), 2))
    std = F.when(F.col("count") > 1, F.sqrt(F.try_divide(apart, F.col("count") - 1)))
    quartiles = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for name, q in QUARTILES.items()}
    return merged.select(*keys, "from_year", "to_year", "count", "mean", std.alias("std"), "min", *[q.alias(n) for n, q in quartiles.items()], "max")


def describe_year_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each economy's headline changes over every range of whole years, from yearly summaries stored once."""
    panel = load_panel(spark, base_dir, value_cols=HEADLINE_LEVELS, carry_cols=("economy_code",))
    rows = feat.with_changes(panel, HEADLINE_LEVELS)
    summaries = yearly_summaries(rows, ["economy_code"], [f"{c}_mom" for c in HEADLINE_LEVELS])
    stored = write_table(summaries, table_folder(spark, "yearly_summaries", base_dir))
    return describe_ranges(spark.read.parquet(stored), ["economy_code"])


def change_column_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of every change column, lags and rolling terms included, with the headline change, per series."""
    panel = load_panel(spark, base_dir, value_cols=CHANGE_INDICATORS, carry_cols=())
    moms = [f"{c}_mom" for c in CHANGE_INDICATORS]
    headline = [f"{c}_mom" for c in HEADLINE_LEVELS]
    w = feat.ordered_window()
    terms = feat.lag_columns(moms, (1, 2, 3, 6, 12))
    for m in moms:
        terms |= {f"{m}_ma{k}": feat.rolling_mean_expr(m, k) for k in (3, 6)} | {f"{m}_vol{k}": feat.rolling_std_expr(m, k) for k in (3, 6)}
    for m in headline:
        terms[f"{m}_momentum"] = F.col(m) - F.lag(m).over(w)
        terms[f"{m}_roc"] = F.try_divide(feat.forward_filled(m), feat.forward_filled(m, back=1)) - F.lit(1.0)
    rows = feat.with_changes(panel, CHANGE_INDICATORS).withColumns(terms)
    rows = rows.withColumns({f"{m}_acceleration": F.col(f"{m}_momentum") - F.lag(f"{m}_momentum").over(w) for m in headline})
    names = [*moms, *terms, *(f"{m}_acceleration" for m in headline)]
    rows = feat.fill_forward_backward(rows.select("series_id", "date", *names), names).withColumn("_y", F.col(TARGET))
    long = stats.to_long(rows, ["series_id", "_y"], names, "column")
    both = F.col("value").isNotNull() & F.col("_y").isNotNull()
    return long.groupBy("series_id", "column").agg(F.count_if(both).alias("n"), stats.pearson(F.col("value"), F.col("_y")).alias("corr"))
