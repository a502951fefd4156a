"""Report tables over exported forecasts: stacked errors, metrics with importances, and an audit against data vintages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import FORECAST_PAGE_WEIGHTS, MEMBERS
from panelcast.functions.expressions import finite_or_null
from panelcast.operators import forecasts as fc
from panelcast.plans.common import load_forecasts
from panelcast.plans.forecasts.jobs import METRIC_DIRECTIONS, with_hybrid
from panelcast.session import table_folder
from panelcast.sources import read_forecasts, read_indicator_months, write_table
from panelcast.sources.tables import read_table

RUN = list(fc.RUN)


def stack_model_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The members' and their blend's errors as one long table, all held against the step's one actual."""
    steps = load_forecasts(spark, base_dir).groupBy(*fc.STEP_KEY).agg(
        F.max("target_date").alias("target_date"),
        F.max("actual").alias("actual"),
        *[F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(m) for m in MEMBERS],
    )
    hybrid = sum((F.lit(w) * F.col(m) for m, w in FORECAST_PAGE_WEIGHTS.items()), F.lit(0.0))
    models = {**{m: F.col(m) for m in MEMBERS}, "hybrid": hybrid}
    long = steps.select(
        *fc.STEP_KEY, "target_date", "actual",
        F.inline(F.array(*[F.struct(F.lit(m).alias("model"), p.alias("prediction")) for m, p in models.items()])),
    )
    return fc.scored(long).select(
        *RUN, "step", "target_date", "actual", "prediction", *[v.alias(k) for k, v in fc.error_columns().items()]
    )


def sink_model_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics and feature importances per model and blend, written as a table partitioned by report and read back."""
    rows = with_hybrid(load_forecasts(spark, base_dir)).where(F.col("model").isin(*MEMBERS, "hybrid"))
    metrics = fc.scored(rows).groupBy(*RUN).agg(*fc.metric_aggregates()).select(
        F.col("model").alias("report"), F.lit("metric").alias("kind"), "series_id", "target", "origin",
        F.inline(F.array(*[F.struct(F.lit(m).alias("name"), F.col(m).alias("value")) for m in METRIC_DIRECTIONS])),
    )
    key = ["report", "series_id", "target", "origin", "feature"]
    importances = read_table(spark, base_dir, "model_importances").groupBy(*key).agg(F.max("importance").alias("value"))
    importances = importances.select(
        "report", F.lit("importance").alias("kind"), "series_id", "target", "origin", F.col("feature").alias("name"), "value"
    )
    report = metrics.unionByName(importances)
    path = write_table(report, table_folder(spark, "model_reports", base_dir), partition_by=["report"])
    return spark.read.parquet(path).select(report.columns)


def forecast_vintage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each forecast run could know: months published by its export, months still missing, months revised later.

    Releases are gathered per series and month, so copies collapse before the
    shuffle, and a run meets the months of its own series only.
    """
    runs = read_forecasts(spark, base_dir).groupBy(*RUN).agg(F.min("created_at").alias("exported_at"))
    release = F.struct("released_at", "record_id", finite_or_null("overall_index").alias("level"))
    months = read_indicator_months(spark, base_dir).groupBy("series_id", "date").agg(F.collect_set(release).alias("releases"))
    pairs = runs.join(months.where("date IS NOT NULL"), (runs["series_id"] == months["series_id"]) & (F.col("date") <= F.col("origin")), "left")
    seen = F.array_max(F.filter("releases", lambda r: r["released_at"] <= F.col("exported_at")))
    pairs = pairs.select(*[runs[c] for c in runs.columns], "date", seen.alias("seen"), F.array_max("releases").alias("last"))
    known = F.col("seen").isNotNull()
    revised = known & ~F.col("seen.level").eqNullSafe(F.col("last.level"))
    return pairs.groupBy(*RUN, "exported_at").agg(
        F.count("date").alias("n_months"),
        F.count_if(known).alias("n_known"),
        F.count_if(F.col("date").isNotNull() & ~known).alias("n_late"),
        F.max(F.when(known, F.col("date"))).alias("last_known"),
        F.coalesce(F.bool_or(known & (F.col("date") == F.col("origin"))), F.lit(False)).alias("origin_known"),
        F.count_if(revised).alias("n_revised"),
    )
