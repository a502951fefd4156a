"""Jobs over the exported member forecasts (and the panel, where actuals come from it)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.catalog import FORECAST_MODELS, MEMBERS, PIPELINE_WEIGHTS, TARGETS, Z95
from panelcast.operators import forecasts as fc
from panelcast.operators import features as feat
from panelcast.operators.quantiles import exact_group_quantiles
from panelcast.plans.common import load_forecasts, load_panel, scored_filter
from panelcast.session import output_folder
from panelcast.sources import read_csv_export, write_csv_export

RUN = list(fc.RUN)
STEP = list(fc.STEP_KEY)
HOLDOUT_ORIGIN = "2023-05-01"
FUTURE_ORIGIN = "2025-12-01"


def forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error, absolute error and absolute percentage error of every scored forecast row."""
    df = load_forecasts(spark, base_dir, scored_filter())
    return df.select(*RUN, "step", "target_date", "actual", "prediction", *[v.alias(k) for k, v in fc.error_columns().items()])


def panel_target_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel's month-on-month change of each forecast target, long: ``series_id, target, date, value``."""
    levels = [t[: -len("_mom")] for t in TARGETS]
    df = feat.with_changes(load_panel(spark, base_dir, value_cols=levels, carry_cols=()), levels)
    return df.select(
        "series_id", "date",
        F.inline(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("value")) for t in TARGETS])),
    )


def align_actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each forecast with the panel's actual for the same calendar month (not matched by position)."""
    f = load_forecasts(spark, base_dir).withColumn("date", F.trunc("target_date", "month"))
    actuals = panel_target_changes(spark, base_dir).withColumnRenamed("value", "panel_actual")
    return f.join(actuals, ["series_id", "target", "date"], "left").select(
        *RUN, "step", "target_date", "prediction", "panel_actual"
    )


def forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout accuracy of every run: RMSE, MAE, R², MAPE and directional accuracy."""
    return load_forecasts(spark, base_dir, scored_filter()).groupBy(*RUN).agg(*fc.metric_aggregates())


METRIC_DIRECTIONS = {"rmse": "asc", "mae": "asc", "r2": "desc", "mape": "asc", "directional_accuracy": "desc"}


def with_hybrid(f: DataFrame) -> DataFrame:
    """The forecast rows and, as model ``hybrid``, their fixed-weight blend against the step's actual."""
    hybrid = fc.blend(f, PIPELINE_WEIGHTS).join(
        f.groupBy(*STEP).agg(F.max("actual").alias("actual")), STEP
    ).select("series_id", F.lit("hybrid").alias("model"), "target", "origin", "step", "actual", "prediction")
    return f.select("series_id", "model", "target", "origin", "step", "actual", "prediction").unionByName(hybrid)


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """All models and their fixed-weight blend ranked on each metric per series, target and origin."""
    metrics = fc.scored(with_hybrid(load_forecasts(spark, base_dir))).groupBy(*RUN).agg(*fc.metric_aggregates())
    long = metrics.select(
        "series_id", "target", "origin", "model",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRIC_DIRECTIONS])),
    ).where(F.col("value").isNotNull())
    grp = Window.partitionBy("series_id", "target", "origin", "metric")
    asc = F.rank().over(grp.orderBy(F.col("value").asc()))
    desc = F.rank().over(grp.orderBy(F.col("value").desc()))
    lower_better = F.col("metric").isin([m for m, d in METRIC_DIRECTIONS.items() if d == "asc"])
    ranked = long.withColumns({"_asc": asc, "_desc": desc}).withColumn(
        "rank", F.when(lower_better, F.col("_asc")).otherwise(F.col("_desc")).cast("int")
    )
    return ranked.select("series_id", "target", "origin", "metric", "model", "value", "rank", (F.col("rank") == 1).alias("is_best"))


def interval_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of actuals inside each run's intervals (bounds included) and the mean width."""
    complete = load_forecasts(
        spark, base_dir, F.col("actual").isNotNull() & F.col("lower").isNotNull() & F.col("upper").isNotNull()
    )
    return complete.groupBy(*RUN).agg(
        F.count("*").alias("n"),
        (F.lit(100.0) * F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("double"))).alias("coverage_pct"),
        F.avg(F.col("upper") - F.col("lower")).alias("avg_width"),
    )


def error_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of forecast errors per model and target over all series and origins.

    A model and target pool rows of every series, so a group can be very
    large: quartiles come from the distributed exact-quantile operator, and
    the rest are algebraic aggregates.
    """
    e = load_forecasts(spark, base_dir, scored_filter()).select("model", "target", (F.col("actual") - F.col("prediction")).alias("e"))
    keys = ["model", "target"]
    q = exact_group_quantiles(e, keys, "e", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fences = q.withColumns(
        {"iqr": F.col("q3") - F.col("q1"), "_lo": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")), "_hi": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))}
    )
    x = F.col("e")
    stats = e.join(fences, keys).groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"), F.first("iqr").alias("iqr"),
        F.min(F.when(x >= F.col("_lo"), x)).alias("whisker_lo"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("whisker_hi"),
        F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("n_outliers"),
        F.avg(x).alias("mean_error"),
    )
    return stats


def multi_horizon_metrics(spark: SparkSession, base_dir: str, horizons=(3, 6, 12)) -> DataFrame:
    """RMSE and MAPE over the last 3, 6 and 12 scored steps of each run."""
    s = load_forecasts(spark, base_dir, scored_filter())
    s = s.withColumn("_back", F.row_number().over(Window.partitionBy(*RUN).orderBy(F.col("step").desc())))
    h = s.withColumn("horizon", F.explode(F.array(*[F.lit(x) for x in horizons]))).where(F.col("_back") <= F.col("horizon"))
    e = F.col("actual") - F.col("prediction")
    return h.groupBy(*RUN, "horizon").agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.when(F.col("actual") != 0, F.lit(100.0) * F.abs(F.try_divide(e, F.col("actual"))))).alias("mape"),
    ).select(*RUN, F.col("horizon").cast("int").alias("horizon"), "n", "rmse", "mape")


def forecast_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide table: one row per series, target, origin and step, one prediction column per model."""
    f = load_forecasts(spark, base_dir)
    return f.groupBy(*STEP).agg(
        F.max("target_date").alias("target_date"),
        F.max("actual").alias("actual"),
        *[F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(m) for m in FORECAST_MODELS],
    )


DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("origin", T.DateType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("actual", T.DoubleType()),
    ]
    + [T.StructField(f"{m}_{c}", T.DoubleType()) for m in MEMBERS for c in ("predicted", "error", "lower", "upper")]
)


def detailed_result_rows(f: DataFrame) -> DataFrame:
    """Date and actual, then each member's prediction, error and bounds side by side."""
    members = f.where(F.col("model").isin(list(MEMBERS)))
    cols = []
    for m in MEMBERS:
        is_m = F.col("model") == m
        cols += [
            F.max(F.when(is_m, F.col("prediction"))).alias(f"{m}_predicted"),
            F.max(F.when(is_m, F.col("actual") - F.col("prediction"))).alias(f"_{m}_own_error"),
            F.max(F.when(is_m, F.col("lower"))).alias(f"{m}_lower"),
            F.max(F.when(is_m, F.col("upper"))).alias(f"{m}_upper"),
        ]
    wide = members.groupBy(*STEP).agg(F.max("target_date").alias("target_date"), F.max("actual").alias("actual"), *cols)
    out = ["series_id", "target", "origin", "step", "target_date", "actual"]
    for m in MEMBERS:
        out += [f"{m}_predicted", (F.col("actual") - F.col(f"{m}_predicted")).alias(f"{m}_error"), f"{m}_lower", f"{m}_upper"]
    return wide.select(*out)


def detailed_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detailed results, exported as CSV with a header and read back with the same values."""
    path = output_folder(spark, "detailed_results")
    write_csv_export(detailed_result_rows(load_forecasts(spark, base_dir)), path)
    return read_csv_export(spark, path, DETAIL_SCHEMA)


def model_performance_report(spark: SparkSession, base_dir: str, origin: str = HOLDOUT_ORIGIN) -> DataFrame:
    """Holdout metrics and interval coverage per series, member model and target for one origin.

    The error, coverage and detailed-results tables are exported as CSV.
    """
    f = load_forecasts(spark, base_dir).where(F.col("origin") == F.lit(origin).cast("date"))
    keys = ["series_id", "model", "target"]
    metrics = fc.scored(f).groupBy(*keys).agg(*fc.metric_aggregates())
    coverage = f.groupBy(*keys).agg(*fc.coverage_aggregates())
    report = metrics.join(coverage, keys, "left").select(
        *keys, "n", "rmse", "mae", "r2", "mape", "n_zero_actual", "directional_accuracy", "coverage_pct", "avg_width"
    )
    folder = output_folder(spark, "model_performance")
    errors = fc.scored(f).select(*keys, "step", "target_date", "actual", "prediction", *[v.alias(k) for k, v in fc.error_columns().items()])
    write_csv_export(errors, f"{folder}/errors")
    write_csv_export(coverage.where(F.col("_n_cov") > 0).drop("_n_cov"), f"{folder}/coverage")
    write_csv_export(detailed_result_rows(f), f"{folder}/detailed_results")
    return report


def weighted_blend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixed-weight hybrid forecast (0.5 SARIMAX, 0.25 boosting, 0.25 forest) per step."""
    return fc.blend(load_forecasts(spark, base_dir), PIPELINE_WEIGHTS).select(*STEP, "target_date", "prediction")


def blend_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The members' interval bounds blended with the same fixed weights."""
    return fc.blend(load_forecasts(spark, base_dir), PIPELINE_WEIGHTS, ["lower", "upper"]).select(*STEP, "lower", "upper")


def accuracy_weights(steps: DataFrame, group: list[str], window: int = 3) -> DataFrame:
    """Member weights per ``group`` from its complete ``steps``, which have the actual and one column for each member.

    A member's score is the mean of ``w_i·|actual − prediction|`` over the last
    ``window`` steps, with recency weights ``w_i``; weights are the normalised
    inverse scores, and members with a zero score share all the weight.
    """
    w = Window.partitionBy(*group).orderBy("step")
    i = F.row_number().over(w)
    n = F.count("*").over(Window.partitionBy(*group))
    recency = F.lit(0.5) + F.lit(0.5) * (i - F.lit(1)) / F.greatest(n - F.lit(1), F.lit(1))
    tagged = steps.withColumns({"_rw": recency, "_back": n - i + F.lit(1)}).where(F.col("_back") <= window)
    scores = tagged.groupBy(*group).agg(
        *[F.avg(F.col("_rw") * F.abs(F.col("actual") - F.col(m))).alias(m) for m in MEMBERS]
    )
    long = scores.select(*group, F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("score")) for m in MEMBERS])))
    g = Window.partitionBy(*group)
    zeros = F.count_if(F.col("score") == 0).over(g)
    inv = F.try_divide(F.lit(1.0), F.col("score"))
    inv_sum = F.sum(inv).over(g)
    weight = F.when(zeros > 0, F.when(F.col("score") == 0, F.try_divide(F.lit(1.0), zeros)).otherwise(F.lit(0.0))).otherwise(
        F.try_divide(inv, inv_sum)
    )
    return long.select(*group, "model", weight.alias("weight"))


def complete_steps(forecasts: DataFrame) -> DataFrame:
    """The steps with an actual and a prediction of every member, one column for each."""
    wide = forecasts.groupBy(*STEP).agg(
        F.max("target_date").alias("target_date"), F.max("actual").alias("actual"),
        *[F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(m) for m in MEMBERS],
    )
    return wide.dropna(subset=["actual", *MEMBERS])


def dynamic_weights(spark: SparkSession, base_dir: str, window: int = 3) -> DataFrame:
    """Blend weights from recency-weighted absolute errors of the last ``window`` complete steps of each forecast."""
    members = load_forecasts(spark, base_dir).where(F.col("model").isin(list(MEMBERS)))
    return accuracy_weights(complete_steps(members), ["series_id", "target", "origin"], window)


def blend_weight_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of the blend with weights learned from the forecast before, with the fixed weights and with equal ones.

    Weights are learned from the latest earlier forecast of the series and
    target that had realised steps by the month of this one's origin, and from
    those steps alone.
    """
    steps = complete_steps(load_forecasts(spark, base_dir))
    key = ["series_id", "target", "origin"]
    origins = steps.select(*key).distinct()
    earlier = steps.withColumnRenamed("origin", "learned_from").join(origins, ["series_id", "target"])
    earlier = earlier.where((F.col("learned_from") < F.col("origin")) & (F.col("target_date") <= F.last_day("origin")))
    latest = F.max("learned_from").over(Window.partitionBy(*key))
    known = earlier.withColumn("_latest", latest).where("learned_from = _latest")
    learned = accuracy_weights(known, [*key, "learned_from"]).groupBy(*key, "learned_from").agg(
        *[F.max(F.when(F.col("model") == m, F.col("weight"))).alias(f"{m}_weight") for m in MEMBERS]
    )
    learned = learned.join(known.groupBy(*key).agg(F.count("*").alias("n_learned")), key)

    def scheme(name: str, weights: list) -> Column:
        return F.struct(F.lit(name).alias("scheme"), *[w.alias(f"{m}_weight") for m, w in zip(MEMBERS, weights)])

    schemes = F.array(
        scheme("dynamic", [F.col(f"{m}_weight") for m in MEMBERS]),
        scheme("fixed", [F.lit(PIPELINE_WEIGHTS[m]) for m in MEMBERS]),
        scheme("equal", [F.lit(1.0) / F.lit(float(len(MEMBERS)))] * len(MEMBERS)),
    )
    tried = steps.join(learned.select(*key, "learned_from", "n_learned", F.inline(schemes)), key)
    error = F.col("actual") - sum((F.col(f"{m}_weight") * F.col(m) for m in MEMBERS), F.lit(0.0))
    weights = [f"{m}_weight" for m in MEMBERS]
    scored = tried.groupBy(*key, "scheme", "learned_from", "n_learned", *weights).agg(F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"))
    fixed = F.max(F.when(F.col("scheme") == "fixed", F.col("rmse"))).over(Window.partitionBy(*key))
    return scored.withColumn("gain_pct", F.lit(100.0) * (F.lit(1.0) - F.try_divide("rmse", fixed)))


def volatility_clamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's predictions with step changes limited by the volatility of earlier clamped values."""
    return fc.volatility_clamp(load_forecasts(spark, base_dir)).select(*RUN, F.col("step").cast("int").alias("step"), "prediction", "clamped")


def step_clamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run clipped to 1.0 below and 1.5 above the previous value, starting from the actual at the origin."""
    f = load_forecasts(spark, base_dir)
    starts = panel_target_changes(spark, base_dir).select(
        "series_id", "target", F.col("date").alias("origin"), F.col("value").alias("start")
    )
    joined = f.join(starts, ["series_id", "target", "origin"], "left")
    return fc.step_clamp(joined).select(*RUN, F.col("step").cast("int").alias("step"), "prediction", "clamped")


def residual_interval(spark: SparkSession, base_dir: str, fit_origin: str = HOLDOUT_ORIGIN, future_origin: str = FUTURE_ORIGIN) -> DataFrame:
    """Constant-width bands for future forecasts from the spread of holdout residuals per series, model and target."""
    origins = F.col("origin").isin(F.lit(fit_origin).cast("date"), F.lit(future_origin).cast("date"))
    f = load_forecasts(spark, base_dir, origins)
    keys = ["series_id", "model", "target"]
    fit = (F.col("origin") == F.lit(fit_origin).cast("date")) & F.col("actual").isNotNull() & F.col("prediction").isNotNull()
    sigma = F.stddev_pop(F.when(fit, F.col("actual") - F.col("prediction"))).over(Window.partitionBy(*keys))
    out = f.withColumn("sigma", sigma).where(F.col("origin") == F.lit(future_origin).cast("date"))
    half = F.lit(1.96) * F.col("sigma")
    return out.select(*RUN, "step", "prediction", "sigma", (F.col("prediction") - half).alias("lower"), (F.col("prediction") + half).alias("upper"))


def dispersion_interval(spark: SparkSession, base_dir: str, scale: float = 0.1) -> DataFrame:
    """Prediction ± z·0.1·(population deviation of the run's predictions)."""
    f = load_forecasts(spark, base_dir)
    s = F.stddev_pop("prediction").over(Window.partitionBy(*RUN))
    half = F.lit(Z95 * scale) * s
    return f.select(*RUN, "step", "prediction", (F.col("prediction") - half).alias("lower"), (F.col("prediction") + half).alias("upper"))


def prediction_quantile_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2.5th and 97.5th percentiles of each run's predictions, the same on every step."""
    f = load_forecasts(spark, base_dir)
    w = Window.partitionBy(*RUN)
    out = f.withColumns({"_q": F.percentile("prediction", [0.025, 0.975]).over(w), "_np": F.count("prediction").over(w)})
    return out.where(F.col("_np") > 0).select(*RUN, "step", "prediction", F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper"))
