"""Feature and projection jobs over the panel.

All features of a job share the series window (partitioned by series, ordered
by date), so each job plans one exchange for the latest-release choice and
one for the series windows, whatever the number of features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.catalog import CHANGE_INDICATORS, HEADLINE_LEVELS, INDICATORS, MODEL_FEATURES, SPLIT_DATE, TARGET
from panelcast.functions.expressions import calendar_columns, month_end_after
from panelcast.operators import features as feat
from panelcast.operators.scaling import robust_scale_columns
from panelcast.plans.common import load_panel
from panelcast.sources import read_catalog

KEYS = ["series_id"]


def _with_moms(spark: SparkSession, base_dir: str, levels, extra=(), carry=()) -> DataFrame:
    panel = load_panel(spark, base_dir, value_cols=tuple(dict.fromkeys(list(levels) + list(extra))), carry_cols=carry)
    return feat.with_changes(panel, levels)


def rolling_volatility_12(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve-row rolling mean and volatility of the three headline price changes."""
    df = _with_moms(spark, base_dir, HEADLINE_LEVELS)
    moms = [f"{x}_mom" for x in HEADLINE_LEVELS]
    out = df.withColumns(feat.rolling_columns(moms, [12]))
    return out.select("series_id", "date", *[c for m in moms for c in (f"{m}_ma12", f"{m}_vol12")])


def trend_momentum_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend, momentum and volatility of the headline change; momentum and trend of three drivers.

    Every output column is then filled forward and backward within its series.
    """
    df = _with_moms(spark, base_dir, ["overall_index", "broad_money_m2"], extra=["policy_rate", "usd"])
    y = TARGET
    w = feat.ordered_window()
    layer = {
        "trend_3m": feat.rolling_mean_expr(y, 3),
        "trend_6m": feat.rolling_mean_expr(y, 6),
        "trend_12m": feat.rolling_mean_expr(y, 12),
        "volatility_3m": feat.rolling_std_expr(y, 3),
        "volatility_6m": feat.rolling_std_expr(y, 6),
    }
    for c in ("broad_money_m2_mom", "policy_rate", "usd"):
        layer[f"{c}_momentum"] = F.col(c) - F.lag(F.col(c), 1).over(w)
        layer[f"{c}_trend"] = feat.rolling_mean_expr(c, 3)
    df = df.withColumns(layer).withColumns(
        {"momentum_3m": F.col(y) - F.col("trend_3m"), "momentum_6m": F.col(y) - F.col("trend_6m")}
    )
    outputs = [
        "trend_3m", "trend_6m", "trend_12m", "momentum_3m", "momentum_6m", "volatility_3m", "volatility_6m",
        "broad_money_m2_mom_momentum", "broad_money_m2_mom_trend", "policy_rate_momentum", "policy_rate_trend",
        "usd_momentum", "usd_trend",
    ]
    return feat.fill_forward_backward(df.select("series_id", "date", *outputs), outputs)


def seasonal_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar terms and the series' historical mean and deviation of the headline change by calendar month."""
    df = _with_moms(spark, base_dir, ["overall_index"])
    cal = calendar_columns("date", with_quarter_terms=False)
    df = df.withColumns(cal)
    wm = Window.partitionBy("series_id", "month")
    return df.select(
        "series_id", "date", "month", "quarter", "month_sin", "month_cos",
        F.avg(TARGET).over(wm).alias("hist_mean"), F.stddev_samp(TARGET).over(wm).alias("hist_std"),
    )


def autoregressive_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driver levels with three-row means and lags 1, 3, 6, 12 of the headline change (no filling)."""
    df = _with_moms(spark, base_dir, ["overall_index", "broad_money_m2", "food_and_beverage"], extra=["policy_rate"])
    drivers = ["broad_money_m2_mom", "policy_rate", "food_and_beverage_mom"]
    layer = {f"{c}_ma3": feat.rolling_mean_expr(c, 3) for c in drivers}
    layer.update(feat.lag_columns([TARGET], (1, 3, 6, 12), fmt="target_lag_{k}"))
    df = df.withColumns(layer)
    return df.select(
        "series_id", "date", *[c for d in drivers for c in (d, f"{d}_ma3")],
        "target_lag_1", "target_lag_3", "target_lag_6", "target_lag_12",
    )


def seasonal_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline change split into a centred 12-row trend, a calendar-month mean and a residual."""
    df = _with_moms(spark, base_dir, ["overall_index"]).withColumn("y", F.col(TARGET))
    centred = feat.ordered_window().rowsBetween(-6, 5)
    df = df.withColumns(
        {
            "trend": F.when(F.count("y").over(centred) == 12, F.avg("y").over(centred)),
            "seasonal": F.avg("y").over(Window.partitionBy("series_id", F.month("date"))),
        }
    )
    return df.select("series_id", "date", "y", "trend", "seasonal", (F.col("y") - F.col("trend") - F.col("seasonal")).alias("residual"))


def component_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each basket component's month-on-month change times its catalog basket weight."""
    # The catalog holds each indicator once, so the list is bounded by the panel's columns.
    weights = read_catalog(spark, base_dir).where(F.col("basket_weight").isNotNull()).select(
        F.col("indicator").alias("component"), F.col("basket_weight").alias("weight")
    )
    components = sorted(row["component"] for row in weights.collect())
    df = _with_moms(spark, base_dir, components)
    long = df.select(
        "series_id", "date",
        F.inline(F.array(*[F.struct(F.lit(c).alias("component"), F.col(f"{c}_mom").alias("mom")) for c in components])),
    )
    out = long.join(F.broadcast(weights), "component")
    return out.select("series_id", "date", "component", "mom", "weight", (F.col("mom") * F.col("weight")).alias("contribution"))


def robust_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve model features scaled by median and IQR fitted on each series' training rows."""
    mom_levels = [c[:-4] for c in MODEL_FEATURES if c.endswith("_mom")]
    levels = [c for c in MODEL_FEATURES if not c.endswith("_mom")]
    df = _with_moms(spark, base_dir, mom_levels, extra=levels)
    df = feat.fill_forward_backward(df.select("series_id", "date", *MODEL_FEATURES), MODEL_FEATURES)
    train = F.col("date") < F.lit(SPLIT_DATE).cast("date")
    scaled = robust_scale_columns(df, MODEL_FEATURES, train, KEYS)
    return scaled.select(
        "series_id", "date", F.when(train, "train").otherwise("test").alias("split"), *MODEL_FEATURES
    )


KPI_METRICS = ("overall_index_mom", "overall_index_yoy", "food_and_beverage_mom", "non_food_and_services_mom")


def _kpi_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = load_panel(spark, base_dir, value_cols=HEADLINE_LEVELS, carry_cols=())
    df = panel.withColumns(
        {
            "overall_index_mom": feat.change_expr("overall_index", 1),
            "overall_index_yoy": feat.change_expr("overall_index", 12),
            "food_and_beverage_mom": feat.change_expr("food_and_beverage", 1),
            "non_food_and_services_mom": feat.change_expr("non_food_and_services", 1),
        }
    )
    return feat.fill_forward_backward(df.select("series_id", "date", *KPI_METRICS), KPI_METRICS)


def _latest_with_previous(df: DataFrame) -> DataFrame:
    w = feat.ordered_window()
    last = df.withColumns(
        {**{f"_prev_{m}": F.lag(m, 1).over(w) for m in KPI_METRICS}, "_is_last": F.lead("date", 1).over(w).isNull()}
    ).where("_is_last")
    long = last.select(
        "series_id", "date",
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"_prev_{m}").alias("previous")) for m in KPI_METRICS]
            )
        ),
    )
    return long.select("series_id", "metric", "date", "value", "previous", (F.col("value") - F.col("previous")).alias("delta"))


def latest_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest value of the four headline inflation measures per series and its change from the row before."""
    return _latest_with_previous(_kpi_frame(spark, base_dir))


def dashboard_overview(spark: SparkSession, base_dir: str, start: str = "2020-01-01", end: str = "2025-12-01") -> DataFrame:
    """Dashboard: changes over the whole history, then the latest kept row in a date range and its change."""
    df = _kpi_frame(spark, base_dir)
    kept = df.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return _latest_with_previous(kept)


def seasonal_lookup(spark: SparkSession, base_dir: str, horizon: int = 12) -> DataFrame:
    """The series' calendar-month mean and deviation of the headline change on its future month-end dates.

    One aggregate per series (reusing the series partitioning of the change
    windows) gives the last date and the twelve calendar-month means and
    deviations; each future step reads its month's pair.
    """
    df = _with_moms(spark, base_dir, ["overall_index"])
    y = F.col(TARGET)
    month = F.month("date")
    per_series = df.groupBy("series_id").agg(
        F.max("date").alias("last_date"),
        F.array(*[F.avg(F.when(month == k, y)) for k in range(1, 13)]).alias("_mean"),
        F.array(*[F.stddev_samp(F.when(month == k, y)) for k in range(1, 13)]).alias("_std"),
    )
    future = per_series.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "date", month_end_after("last_date", F.col("step"))
    )
    m = F.month("date")
    return future.select(
        "series_id", F.col("step").cast("int").alias("step"), "date", m.alias("month"),
        F.element_at("_mean", m).alias("hist_mean"), F.element_at("_std", m).alias("hist_std"),
    )


def drift_projection(spark: SparkSession, base_dir: str, horizon: int = 12) -> DataFrame:
    """Every indicator and change column projected ``horizon`` months along its recent linear drift.

    With ``L`` the last value and ``E`` the value 11 rows earlier (both after
    filling forward, then backward), ``v_h = L + h·(L − E)/12``; change
    columns give the percent change of the projected path, 0 from a zero base.

    Only two filled values per series and column are needed, so they are read
    off with one series-level aggregate instead of filling every row: ``L`` is
    the last non-null value, ``E`` the last non-null value at or before row
    ``n − 11``, else the first non-null value.  The aggregate reuses the
    partitioning of the change windows.
    """
    panel = load_panel(spark, base_dir, carry_cols=())
    moms = [f"{c}_mom" for c in CHANGE_INDICATORS]
    cols = list(INDICATORS) + moms
    df = feat.with_changes(panel, CHANGE_INDICATORS)
    w = feat.ordered_window()
    df = df.select(
        "series_id", "date", *cols,
        F.row_number().over(w).alias("_r"), F.count("*").over(Window.partitionBy("series_id")).alias("_n"),
    )
    early = F.col("_r") <= F.col("_n") - F.lit(11)
    aggs = [F.max("date").alias("last_date"), F.first("_n").alias("_n")]
    for c in cols:
        present = F.col(c).isNotNull()
        aggs += [
            F.max_by(F.col(c), F.when(present, F.col("date"))).alias(f"{c}__last"),
            F.min_by(F.col(c), F.when(present, F.col("date"))).alias(f"{c}__first"),
            F.max_by(F.col(c), F.when(present & early, F.col("date"))).alias(f"{c}__early"),
        ]
    ends = df.groupBy("series_id").agg(*aggs)
    long = ends.select(
        "series_id", "last_date", "_n",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.coalesce(F.col(f"{c}__last"), F.col(f"{c}__first")).alias("L"),
                        F.coalesce(F.col(f"{c}__early"), F.col(f"{c}__first")).alias("E"),
                    )
                    for c in cols
                ]
            )
        ),
    )
    steps = long.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    slope = (F.col("L") - F.col("E")) / F.lit(12.0)
    v = F.col("L") + F.col("step") * slope
    v_prev = F.col("L") + (F.col("step") - F.lit(1)) * slope
    is_change = F.col("column_name").endswith("_mom")
    change = F.when(v_prev == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.try_divide(v - v_prev, F.abs(v_prev)))
    defined = F.col("L").isNotNull() & F.col("E").isNotNull() & (F.col("_n") >= 12)
    value = F.when(defined, F.when(is_change, change).otherwise(v))
    return steps.select(
        "series_id", F.col("step").cast("int").alias("step"), month_end_after("last_date", F.col("step")).alias("date"),
        "column_name", value.alias("value"),
    )


def index_projection(spark: SparkSession, base_dir: str, horizon: int = 12) -> DataFrame:
    """The headline index a year ahead from its mean and calendar-month changes, with a widening band.

    ``level_h = L·Π(1 + (m + mm(month_j))/100)`` over the future months up to
    ``h``; a month without history makes that and later levels NULL.  One
    aggregate per series (it reuses the series partitioning of the change
    windows) gives the last level, the mean and deviation of the changes and
    the twelve calendar-month means; the future steps are generated from that
    row and the product is a running window ``product`` over the steps.
    """
    df = _with_moms(spark, base_dir, ["overall_index"])
    y = F.col(TARGET)
    month = F.month("date")
    per_series = df.groupBy("series_id").agg(
        F.max_by("overall_index", F.when(F.col("overall_index").isNotNull(), F.col("date"))).alias("L"),
        F.avg(y).alias("m"),
        F.stddev_samp(y).alias("sd"),
        F.max("date").alias("last_date"),
        F.array(*[F.avg(F.when(month == k, y)) for k in range(1, 13)]).alias("_mm"),
    )
    rows = per_series.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "date", month_end_after("last_date", F.col("step"))
    )
    factor = F.lit(1.0) + (F.col("m") + F.element_at("_mm", F.month("date"))) / F.lit(100.0)
    run = Window.partitionBy("series_id").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("series_id").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.when(
        (F.count_if(factor.isNull()).over(run) == 0) & F.col("L").isNotNull() & F.col("sd").isNotNull(),
        F.col("L") * F.product(factor).over(run),
    )
    rows = rows.withColumn("level", level)
    band = F.col("sd") * F.sqrt(F.col("step") / F.lit(12.0)) / F.lit(100.0)
    total = F.lit(100.0) * (F.try_divide(F.max_by("level", "step").over(whole), F.col("L")) - F.lit(1.0))
    return rows.select(
        "series_id", F.col("step").cast("int").alias("step"), "date", "level",
        (F.col("level") * (F.lit(1.0) - band)).alias("lower"), (F.col("level") * (F.lit(1.0) + band)).alias("upper"),
        total.alias("total_change_pct"),
    )


def build_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full feature table: the panel plus 227 derived columns, filled forward and backward per series.

    Calendar terms (6); month-on-month and year-on-year changes of the 19
    change indicators (38); lags 1, 2, 3, 6 and 12 (95) and 3- and 6-row
    rolling means and volatilities (76) of every change; three interaction
    products; first difference, rate of change and acceleration of the three
    headline changes (9).  All windows share the series partitioning.
    """
    panel = load_panel(spark, base_dir, carry_cols=())
    return feat.feature_table(panel, CHANGE_INDICATORS)


def feature_table_grouped(spark: SparkSession, base_dir: str) -> DataFrame:
    """The grouped feature recipe on the panel's changes: 81 derived columns, filled per series."""
    from panelcast.catalog import MONETARY_FEATURES, PRICE_FEATURES

    levels = ["overall_index"] + [c[: -len("_mom")] for c in PRICE_FEATURES + MONETARY_FEATURES if c.endswith("_mom")]
    panel = load_panel(spark, base_dir, value_cols=levels + ["policy_rate"], carry_cols=())
    df = feat.with_changes(panel, levels)
    inputs = [TARGET, *PRICE_FEATURES, *MONETARY_FEATURES]
    df = df.select("series_id", "date", *inputs)
    return feat.grouped_feature_table(df, TARGET, PRICE_FEATURES, MONETARY_FEATURES)


def feature_table_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full feature table written as a CSV table with a header and read back with its schema.

    The export replaces an earlier one in a fresh output folder; doubles are
    written in their shortest exact form, so the read-back values are equal.
    """
    from panelcast.session import output_folder
    from panelcast.sources import write_csv_export
    from panelcast.sources.tables import read_series_csv

    table = build_feature_table(spark, base_dir)
    path = output_folder(spark, "feature_table")
    write_csv_export(table, path)
    return read_series_csv(spark, path, table.schema)
