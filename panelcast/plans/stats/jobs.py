"""Jobs that describe the panel: moments, profiles, correlations, distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import CHANGE_INDICATORS, INDICATORS, TARGET
from panelcast.operators import features as feat
from panelcast.operators import stats
from panelcast.operators.quantiles import exact_group_quantiles
from panelcast.plans.common import load_panel

KEYS = ["series_id"]


def panel_changes(spark: SparkSession, base_dir: str, levels=("overall_index",), carry=()) -> DataFrame:
    """The panel with ``<x>_mom`` for each of ``levels`` (changes never span two series)."""
    panel = load_panel(spark, base_dir, value_cols=levels, carry_cols=carry)
    return feat.with_changes(panel, levels)


def describe_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum, exact quartiles and maximum of every indicator per series."""
    long = stats.to_long(load_panel(spark, base_dir, carry_cols=()), KEYS, INDICATORS)
    return stats.describe(long, KEYS + ["indicator"])


def approx_describe_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count, mean, deviation and range with quartiles that are values of the data.

    Each quartile is the order statistic at the rank nearest ``q·(n−1)``: one
    of the values, within half a rank of the exact position.  A group is one
    series and indicator, bounded by the month span, so its sorted values fit
    one aggregation buffer and everything comes from a single aggregate.
    Pooled groups that grow with the panel use the distributed quantile
    operator instead (see :func:`approx_cross_section_quantiles`).
    """
    long = stats.to_long(load_panel(spark, base_dir, carry_cols=()), KEYS, INDICATORS)
    keys = KEYS + ["indicator"]
    v = F.col("value")
    agg = long.groupBy(*keys).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        F.max(v).alias("max"), F.array_sort(F.collect_list(v)).alias("_sorted"),
    )
    n = F.size("_sorted")

    def nearest(q: float):
        return F.when(n > 0, F.element_at("_sorted", (F.round(F.lit(q) * (n - F.lit(1))) + F.lit(1)).cast("int")))

    return agg.select(
        *keys, "count", "mean", "std", "min",
        nearest(0.25).alias("q25"), nearest(0.5).alias("q50"), nearest(0.75).alias("q75"), "max",
    )


def summary_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, deviation, range and bias-corrected skewness per series and indicator, rounded to 2 places."""
    long = stats.to_long(load_panel(spark, base_dir, carry_cols=()), KEYS, INDICATORS)
    return stats.summary_moments(long, KEYS + ["indicator"])


def _calendar_profile(spark: SparkSession, base_dir: str, period: str) -> DataFrame:
    panel = load_panel(spark, base_dir, carry_cols=())
    # A series' months meet in one task before they are summed up, so that no other task holds groups of that series.
    panel = panel.repartition(*KEYS)
    fn = {"month": F.month, "quarter": F.quarter, "year": F.year}[period]
    out = stats.profile_columns(panel.withColumn(period, fn("date")), KEYS, period, INDICATORS)
    return out.select("series_id", "indicator", F.col(period).cast("int").alias(period), "n", "mean", "std")


def monthly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and deviation of every indicator by calendar month, per series."""
    return _calendar_profile(spark, base_dir, "month")


def quarterly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and deviation of every indicator by calendar quarter, per series."""
    return _calendar_profile(spark, base_dir, "quarter")


def yearly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and deviation of every indicator by calendar year, per series."""
    return _calendar_profile(spark, base_dir, "year")


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of indicators within each series."""
    panel = load_panel(spark, base_dir, carry_cols=())
    return stats.pairwise_correlation(panel, KEYS, INDICATORS)


def autocorrelation(spark: SparkSession, base_dir: str, max_lag: int = 12) -> DataFrame:
    """Correlation of the headline change with itself 1 to ``max_lag`` rows earlier, per series."""
    df = panel_changes(spark, base_dir)
    out = stats.lagged_correlation(df, TARGET, max_lag)
    return out.select("series_id", F.col("lag").cast("int").alias("lag"), "n", "acf")


def histogram(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width bins of the headline change per series, from its minimum to its maximum."""
    return stats.equal_width_histogram(panel_changes(spark, base_dir), TARGET, bins)


def box_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of the month-on-month change of each change indicator, per series."""
    df = panel_changes(spark, base_dir, CHANGE_INDICATORS)
    moms = [f"{c}_mom" for c in CHANGE_INDICATORS]
    long = stats.to_long(df.select("series_id", *[F.col(m).alias(m[:-4]) for m in moms]), KEYS, CHANGE_INDICATORS)
    return stats.box_statistics(long, KEYS + ["indicator"]).select(
        "series_id", "indicator", "n", "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi", "n_outliers"
    )


def approx_cross_section_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, the cross-sectional 10th, 50th and 90th percentiles of the headline change.

    A month pools every series, so its group grows with the panel: the
    percentiles are nearest-rank order statistics from the distributed
    quantile operator (sketch band, then the values inside it), and the
    count and mean are algebraic aggregates.
    """
    y = F.col(TARGET)
    df = panel_changes(spark, base_dir).where(y.isNotNull())
    agg = df.groupBy("date").agg(F.count(y).alias("n"), F.avg(y).alias("mean"))
    q = exact_group_quantiles(df, ["date"], TARGET, [0.1, 0.5, 0.9], ["p10", "p50", "p90"], nearest_rank=True)
    return agg.join(q, "date", "left").select("date", "n", "mean", "p10", "p50", "p90")


def mom_seasonal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each economy's mean month-on-month headline change and its volatility by calendar month.

    Changes are computed within each series, then pooled by economy; the
    pooled aggregate is algebraic, so a large economy is combined map-side.
    """
    df = panel_changes(spark, base_dir, carry=("economy_code",))
    out = stats.profile(df.withColumn("month", F.month("date")), ["economy_code"], "month", TARGET)
    return out.select(
        "economy_code", F.col("month").cast("int").alias("month"), "n",
        F.col("mean").alias("mean_mom"), F.col("std").alias("std_mom"),
    )


def total_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change of every indicator from each series' first to its last row."""
    long = stats.to_long(load_panel(spark, base_dir, carry_cols=()), KEYS + ["date"], INDICATORS)
    agg = long.groupBy("series_id", "indicator").agg(
        F.min_by("value", "date").alias("first"), F.max_by("value", "date").alias("last")
    )
    pct = F.lit(100.0) * F.try_divide(F.col("last") - F.col("first"), F.nullif(F.col("first"), F.lit(0.0)))
    return agg.select("series_id", "indicator", "first", "last", pct.alias("total_change_pct"))
