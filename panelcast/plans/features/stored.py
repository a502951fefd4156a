"""Jobs over stored feature tables: sets put side by side without a shuffle, and a refresh after new releases."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import TARGET
from panelcast.functions.expressions import finite_or_null
from panelcast.operators import features as feat
from panelcast.operators.panel import latest_release_panel
from panelcast.plans.common import load_panel
from panelcast.plans.features.jobs import autoregressive_features, seasonal_history_features
from panelcast.plans.stats.analysis import VIEW_LEVELS, view_features
from panelcast.session import output_folder, table_folder
from panelcast.sources import read_indicator_months, write_table


def store_by_series(rows: DataFrame, name: str) -> str:
    """Store one row for each series, its months in an array, bucketed by series; returns the table's name.

    A series has at most one row for each month of the panel's span.
    """
    spark = rows.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    months = F.sort_array(F.collect_list(F.struct("date", *[c for c in rows.columns if c not in ("series_id", "date")])))
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    stored = rows.groupBy("series_id").agg(months.alias(name)).repartition(buckets, "series_id")
    stored.write.bucketBy(buckets, "series_id").option("path", output_folder(spark, name)).saveAsTable(table)
    return table


def side_by_side(spark: SparkSession, first: str, second: str, names: tuple[str, str]) -> DataFrame:
    """The months that both stored sets have, with the columns of both; buckets meet without a shuffle."""
    a, b = names
    both = spark.table(first).hint("merge").join(spark.table(second), "series_id")
    columns = [[f.name for f in both.schema[n].dataType.elementType if f.name != "date"] for n in names]
    other = F.map_from_entries(F.transform(b, lambda m: F.struct(m["date"], m)))
    both = both.withColumn("_other", other)

    def joined(month):
        match = F.try_element_at(F.col("_other"), month["date"])
        return F.struct(match.isNotNull().alias("_met"), month["date"].alias("date"), *[month[c].alias(c) for c in columns[0]], *[match[c].alias(c) for c in columns[1]])

    return both.select("series_id", F.filter(F.transform(a, joined), lambda m: m["_met"]).alias("months"))


def combined_training_set(spark: SparkSession, base_dir: str, train_share: float = 0.8) -> DataFrame:
    """Seasonal and autoregressive features of the complete rows, the first four fifths of each series marked for training."""
    target = feat.with_changes(load_panel(spark, base_dir, value_cols=["overall_index"], carry_cols=()), ["overall_index"])
    recent = autoregressive_features(spark, base_dir).join(target.select("series_id", "date", TARGET), ["series_id", "date"])
    recent = recent.select("series_id", "date", TARGET, *[c for c in recent.columns if c not in ("series_id", "date", TARGET)])
    sets = store_by_series(recent, "autoregressive"), store_by_series(seasonal_history_features(spark, base_dir), "seasonal")
    months = side_by_side(spark, *sets, ("autoregressive", "seasonal"))
    names = [f.name for f in months.schema["months"].dataType.elementType if f.name not in ("_met", "date")]
    complete = F.filter("months", lambda m: reduce(lambda x, y: x & y, [m[c].isNotNull() for c in names]))
    rows = months.select("series_id", complete.alias("months")).select("series_id", F.size("months").alias("n"), F.posexplode("months").alias("i", "m"))
    split = F.when(F.col("i") < F.floor(F.lit(train_share) * F.col("n")), "train").otherwise("test")
    order = [TARGET, "month", "quarter", "month_sin", "month_cos", "hist_mean", "hist_std"]
    return rows.select("series_id", "m.date", split.alias("split"), *[F.col(f"m.{c}") for c in [*order, *[c for c in names if c not in order]]])


def changed_series(releases: DataFrame, since) -> DataFrame:
    """The series whose panel differs with and without the releases from ``since`` on, in its months or in a value."""
    values = F.struct(*[finite_or_null(F.col(c)).alias(c) for c in VIEW_LEVELS])
    order = F.struct("released_at", "record_id")
    before = F.col("released_at") < since
    touched = releases.where(~before).select("series_id").distinct()
    months = releases.join(touched, "series_id", "left_semi").groupBy("series_id", "date").agg(
        F.max_by(values, order).alias("now"), F.max_by(F.when(before, values), F.when(before, order)).alias("then")
    )
    return months.where(~F.col("now").eqNullSafe(F.col("then"))).select("series_id").distinct()


def refresh_feature_table(spark: SparkSession, base_dir: str, since: str = "2026-02-01 00:00:00") -> DataFrame:
    """The feature table of all releases, made from the stored one of those before ``since`` (UTC).

    Only the series that later releases change are computed again; the others
    keep their stored rows.  The result becomes the table's new version.
    """
    table = table_folder(spark, "view_features", base_dir)
    releases = read_indicator_months(spark, base_dir)
    moment = F.to_timestamp(F.lit(f"{since}+00:00"))

    def features(rows: DataFrame) -> DataFrame:
        return view_features(latest_release_panel(rows, value_cols=VIEW_LEVELS, carry_cols=()))

    stored = spark.read.parquet(write_table(features(releases.where(F.col("released_at") < moment)), table))
    changed = changed_series(releases, moment).persist()
    try:
        again = features(releases.join(changed, "series_id", "left_semi")).withColumn("recomputed", F.lit(True))
        kept = stored.join(changed, "series_id", "left_anti").withColumn("recomputed", F.lit(False))
        return spark.read.parquet(write_table(kept.unionByName(again), table))
    finally:
        changed.unpersist()
