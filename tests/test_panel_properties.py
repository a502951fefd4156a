"""Panel properties: row order and unrelated series do not change a series' results."""

from __future__ import annotations

import shutil

import pandas as pd
from pyspark.sql import functions as F

from panelcast.plans.features import jobs as features
from panelcast.plans.forecasts import jobs as forecasts
from panelcast.plans.stats import jobs as stats
from panelcast.sources import read_forecasts, read_indicator_months


def _copy_tables(src, dst, names=("indicator_catalog", "feed_cells")):
    for n in names:
        shutil.copy(f"{src}/{n}.parquet", f"{dst}/{n}.parquet")


def _frame(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_shuffled_rows_give_the_same_results(spark, root, tmp_path):
    base = f"{root}/odd"
    out = str(tmp_path)
    read_indicator_months(spark, base).orderBy(F.rand(17)).repartition(5).write.parquet(f"{out}/indicator_months.parquet")
    read_forecasts(spark, base).orderBy(F.rand(3)).repartition(4).write.parquet(f"{out}/model_forecasts.parquet")
    _copy_tables(base, out)
    for job, keys in (
        (stats.describe_series, ["series_id", "indicator"]),
        (features.trend_momentum_features, ["series_id", "date"]),
        (forecasts.forecast_metrics, ["series_id", "model", "target", "origin"]),
        (forecasts.volatility_clamp, ["series_id", "model", "target", "origin", "step"]),
    ):
        pd.testing.assert_frame_equal(_frame(job(spark, base), keys), _frame(job(spark, out), keys), check_exact=False, rtol=1e-9)


def test_adding_a_series_changes_no_other_series(spark, root, tmp_path):
    base = f"{root}/odd"
    out = str(tmp_path)
    raw = read_indicator_months(spark, base)
    # A made-up extra series: a copy of one series under a new id, with its values scaled.
    one = raw.select("series_id").orderBy("series_id").first()[0]
    extra = raw.where(F.col("series_id") == one).withColumn("series_id", F.lit("ZZZ-9999999")).withColumn(
        "overall_index", F.col("overall_index") * 1.5
    )
    raw.unionByName(extra).write.parquet(f"{out}/indicator_months.parquet")
    _copy_tables(base, out, names=("indicator_catalog",))
    keys = ["series_id", "date"]
    before = _frame(features.rolling_volatility_12(spark, base), keys)
    after = _frame(features.rolling_volatility_12(spark, out).where(F.col("series_id") != "ZZZ-9999999"), keys)
    pd.testing.assert_frame_equal(before, after)
