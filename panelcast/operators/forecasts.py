"""Operators over long forecast tables: errors, metrics, blends, clamps and intervals.

A forecast table has one row per ``series_id, model, target, origin, step``
with ``actual``, ``prediction``, ``lower`` and ``upper``.  A *run* is one
``series_id, model, target, origin``; its rows are its steps, so a run is
bounded by the forecast horizon and per-run arrays and folds stay small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = ("series_id", "model", "target", "origin")
STEP_KEY = ("series_id", "target", "origin", "step")


def error_columns(actual: str = "actual", prediction: str = "prediction") -> dict[str, Column]:
    """Error ``actual − prediction``, its absolute value and the absolute percentage error."""
    e = F.col(actual) - F.col(prediction)
    return {
        "error": e,
        "abs_error": F.abs(e),
        "pct_error": F.lit(100.0) * F.abs(F.try_divide(e, F.nullif(F.col(actual), F.lit(0.0)))),
    }


def scored(df: DataFrame) -> DataFrame:
    """Rows with both an actual and a prediction."""
    return df.where(F.col("actual").isNotNull() & F.col("prediction").isNotNull())


def metric_aggregates(actual: str = "actual", prediction: str = "prediction") -> list[Column]:
    """RMSE, MAE, R², MAPE (skipping zero actuals), zero-actual count and directional accuracy.

    R² is ``1 − MSE / population variance of the actual`` and NULL for a
    constant actual (tested exactly, as minimum equals maximum).  Directional
    accuracy compares the signs of actual and prediction, the sign of 0 being 0.
    """
    a, p = F.col(actual), F.col(prediction)
    e = a - p
    mse = F.avg(e * e)
    return [
        F.count("*").alias("n"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.when(F.min(a) < F.max(a), F.lit(1.0) - F.try_divide(mse, F.var_pop(a))).alias("r2"),
        F.avg(F.when(a != 0, F.lit(100.0) * F.abs(F.try_divide(e, a)))).alias("mape"),
        F.count_if(a == 0).alias("n_zero_actual"),
        (F.lit(100.0) * F.avg((F.signum(a) == F.signum(p)).cast("double"))).alias("directional_accuracy"),
    ]


def coverage_aggregates() -> list[Column]:
    """Share of rows with ``lower <= actual <= upper`` and mean width, over rows with all three."""
    complete = F.col("actual").isNotNull() & F.col("lower").isNotNull() & F.col("upper").isNotNull()
    inside = F.col("actual").between(F.col("lower"), F.col("upper"))
    return [
        F.count_if(complete).alias("_n_cov"),
        (F.lit(100.0) * F.avg(F.when(complete, inside.cast("double")))).alias("coverage_pct"),
        F.avg(F.when(complete, F.col("upper") - F.col("lower"))).alias("avg_width"),
    ]


def weight_of(model: Column, weights: Mapping[str, float]) -> Column:
    """The fixed weight of ``model`` as a literal map lookup (NULL for other models)."""
    pairs = []
    for k, v in weights.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.create_map(*pairs)[model]


def blend(df: DataFrame, weights: Mapping[str, float], cols: Sequence[str] = ("prediction",), keys: Sequence[str] = STEP_KEY) -> DataFrame:
    """Weighted sum of each column over the weighted models per key.

    A blended value is NULL unless every weighted model has a row with a
    non-null value at that key.  Other models are ignored.  One grouped
    aggregate: per-model values are combined map-side before the shuffle.
    """
    members = list(weights)
    rows = df.where(F.col("model").isin(members))
    w = weight_of(F.col("model"), weights)
    aggs = []
    for c in cols:
        # Rows are unique per model and key, so a full count means every member is present.
        complete = F.count_if(F.col(c).isNotNull()) == len(members)
        aggs.append(F.when(complete, F.sum(w * F.col(c))).alias(c))
    return rows.groupBy(*keys).agg(F.max("target_date").alias("target_date"), *aggs)


def clamp(x: Column, lo: Column, hi: Column) -> Column:
    """``x`` moved to the nearer bound when outside ``[lo, hi]``; NULL if any input is NULL."""
    return F.when(x.isNull() | lo.isNull() | hi.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(x, lo), hi))


def _run_arrays(df: DataFrame, run: Sequence[str]) -> DataFrame:
    return df.groupBy(*run).agg(
        F.array_sort(F.collect_list(F.struct(F.col("step").alias("step"), F.col("prediction").alias("p")))).alias("_rows")
    )


def volatility_clamp(df: DataFrame, run: Sequence[str] = RUN) -> DataFrame:
    """Limit step-to-step changes by the volatility of the previous clamped values.

    ``c1 = p1``; ``c2`` within ``c1 − 1 .. c1 + 2``; later steps within
    ``c + max(−1, −2v) .. c + min(2, 2v)`` where ``v`` is the population
    deviation of the up to three previous clamped values.  Each output depends
    on earlier outputs, so the run's steps are folded in order with
    ``aggregate``; a run is bounded by its horizon.  A null prediction makes
    the whole run NULL.
    """
    runs = _run_arrays(df, run)

    def step(acc, row):
        k = F.size(acc)
        prev = F.element_at(acc, -1)
        start = F.greatest(k - F.lit(2), F.lit(1))
        recent = F.slice(acc, start, k - start + F.lit(1))
        m = F.try_divide(F.aggregate(recent, F.lit(0.0), lambda s, v: s + v), F.size(recent))
        vol = F.sqrt(F.try_divide(F.aggregate(recent, F.lit(0.0), lambda s, v: s + (v - m) * (v - m)), F.size(recent)))
        p = row["p"]
        new = (
            F.when(k == 0, p)
            .when(k == 1, clamp(p, prev - F.lit(1.0), prev + F.lit(2.0)))
            .otherwise(clamp(p, prev + F.greatest(F.lit(-1.0), F.lit(-2.0) * vol), prev + F.least(F.lit(2.0), F.lit(2.0) * vol)))
        )
        return F.concat(acc, F.array(new))

    any_null = F.exists(F.col("_rows"), lambda r: r["p"].isNull())
    folded = F.aggregate(F.col("_rows"), F.array().cast("array<double>"), step)
    out = runs.select(*run, "_rows", F.when(~any_null, folded).alias("_c"))
    return out.select(
        *run,
        F.inline(
            F.arrays_zip(
                F.col("_rows.step").alias("step"),
                F.col("_rows.p").alias("prediction"),
                F.coalesce(F.col("_c"), F.array_repeat(F.lit(None).cast("double"), F.size("_rows"))).alias("clamped"),
            )
        ),
    )


def step_clamp(df: DataFrame, start: str = "start", down: float = 1.0, up: float = 1.5, run: Sequence[str] = RUN) -> DataFrame:
    """Clip each step to ``down`` below and ``up`` above the previous clamped value.

    The fold starts from the run's ``start`` value (the last actual); a NULL
    start or prediction makes that and every later value NULL.
    """
    runs = df.groupBy(*run).agg(
        F.first(start).alias("_start"),
        F.array_sort(F.collect_list(F.struct(F.col("step").alias("step"), F.col("prediction").alias("p")))).alias("_rows"),
    )

    def step(acc, row):
        prev = acc["last"]
        new = clamp(row["p"], prev - F.lit(down), prev + F.lit(up))
        return F.struct(new.alias("last"), F.concat(acc["out"], F.array(new)).alias("out"))

    init = F.struct(F.col("_start").cast("double").alias("last"), F.array().cast("array<double>").alias("out"))
    folded = F.aggregate(F.col("_rows"), init, step, lambda acc: acc["out"])
    return runs.select(
        *run,
        F.inline(
            F.arrays_zip(F.col("_rows.step").alias("step"), F.col("_rows.p").alias("prediction"), folded.alias("clamped"))
        ),
    )


def run_window(run: Sequence[str] = RUN) -> Window:
    return Window.partitionBy(*run)


def align_by_position(
    forecasts: DataFrame,
    actuals: DataFrame,
    keys: Sequence[str] = ("series_id", "target"),
    run: Sequence[str] = RUN,
    order: str = "date",
    value: str = "value",
) -> DataFrame:
    """Pair step ``s`` of a run with the ``s``-th of the last ``h`` actual rows of its series (``h`` = run length).

    This is the positional pairing some dashboards use, kept as an opt-in
    alternative to pairing by calendar month: a run of ``h`` steps is scored
    against the ``h`` latest actual rows, whatever their dates.  Rows are
    numbered per key with a window; both sides are then equi-joined on the key
    and the position.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(order)
    numbered = actuals.select(
        *keys, order, F.col(value).alias("positional_actual"),
        F.row_number().over(w).alias("_pos"), F.count("*").over(Window.partitionBy(*keys)).alias("_n"),
    )
    counts = numbered.groupBy(*keys).agg(F.first("_n").alias("_n"))
    h = F.max("step").over(Window.partitionBy(*run))
    f = forecasts.withColumn("_h", h).join(counts, keys, "left")
    f = f.withColumn("_pos", F.col("_n") - F.col("_h") + F.col("step"))
    out = f.join(numbered.drop("_n"), keys + ["_pos"], "left")
    return out.drop("_h", "_n", "_pos").withColumnRenamed(order, "actual_date")
