"""Jobs over stored tables and weight and column screening, against plain pandas versions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.catalog import MEMBERS, TARGET
from panelcast.operators import features as feat
from panelcast.plans.common import load_forecasts, load_panel
from panelcast.plans.features import stored
from panelcast.plans.features.jobs import autoregressive_features, seasonal_history_features
from panelcast.plans.forecasts.jobs import blend_weight_backtest
from panelcast.plans.stats.analysis import VIEW_LEVELS, view_features
from panelcast.plans.stats.ranges import change_column_correlations, describe_ranges, yearly_summaries

KEYS = ["series_id", "date"]


@pytest.fixture(scope="module")
def base(root):
    return f"{root}/sf0.001"


def test_combined_set_keeps_complete_rows_and_joins_without_a_shuffle(spark, base, monkeypatch):
    plans = []
    joined = stored.side_by_side
    monkeypatch.setattr(stored, "side_by_side", lambda *a: plans.append(joined(*a)) or plans[-1])
    got = stored.combined_training_set(spark, base).toPandas().sort_values(KEYS).reset_index(drop=True)
    assert "Exchange" not in plans[0]._jdf.queryExecution().executedPlan().toString()

    target = feat.with_changes(load_panel(spark, base, value_cols=["overall_index"], carry_cols=()), ["overall_index"]).select(*KEYS, TARGET).toPandas()
    want = target.merge(seasonal_history_features(spark, base).toPandas(), on=KEYS).merge(autoregressive_features(spark, base).toPandas(), on=KEYS)
    want = want.dropna().sort_values(KEYS).reset_index(drop=True)
    n, i = want.groupby("series_id")["date"].transform("size"), want.groupby("series_id").cumcount()
    want.insert(2, "split", np.where(i < n * 4 // 5, "train", "test"))
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_refresh_equals_a_rebuild(spark, base):
    got = stored.refresh_feature_table(spark, base).toPandas().sort_values(KEYS).reset_index(drop=True)
    panel = load_panel(spark, base, value_cols=VIEW_LEVELS, carry_cols=())
    want = view_features(panel).toPandas().sort_values(KEYS).reset_index(drop=True)
    pd.testing.assert_frame_equal(got.drop(columns="recomputed"), want)

    releases = spark.read.parquet(f"{base}/indicator_months.parquet").toPandas().replace([np.inf, -np.inf], np.nan).sort_values(["released_at", "record_id"])

    def values(rows):
        latest = rows.drop_duplicates(KEYS, keep="last").sort_values(KEYS)
        return {s: list(map(tuple, g[["date", *VIEW_LEVELS]].fillna(-1e99).to_numpy())) for s, g in latest.groupby("series_id")}

    now, then = values(releases), values(releases[releases["released_at"] < "2026-02-01"])
    changed = {s for s in now if now[s] != then.get(s)}
    assert 0 < len(changed) <= len(now)
    assert set(got.loc[got["recomputed"], "series_id"]) == changed and set(got.loc[~got["recomputed"], "series_id"]) == set(now) - changed


def test_year_ranges_from_summaries(spark):
    rng = np.random.default_rng(4)
    rows = pd.DataFrame({"k": rng.choice(["a", "b"], 30_000, p=[0.9, 0.1]), "date": pd.to_datetime(rng.choice([2001, 2002, 2004], 30_000), format="%Y"), "x": np.round(rng.normal(5, 3, 30_000), 1)})
    rows = pd.concat([rows, pd.DataFrame({"k": ["c", "c", "d"], "date": pd.Timestamp("2001-05-01"), "x": [1.0, 2.0, 7.0]})])
    got = describe_ranges(yearly_summaries(spark.createDataFrame(rows), ["k"], ["x"]), ["k"]).toPandas()
    assert len(got) == 6 + 6 + 1 + 1
    for r in got.itertuples():
        x = np.sort(rows.loc[(rows["k"] == r.k) & rows["date"].dt.year.between(r.from_year, r.to_year), "x"].to_numpy())
        exact = (len(x), x.mean(), x.std(ddof=1) if len(x) > 1 else np.nan, x[0], x[-1])
        assert np.allclose((r.count, r.mean, r.std, r.min, r.max), exact, equal_nan=True)
        for q, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            low, high = np.searchsorted(x, value), np.searchsorted(x, value, "right") - 1
            wanted, slack = q * (len(x) - 1), max(1, 0.01 * len(x))
            assert low <= high and low - slack <= wanted <= high + slack


def test_weights_learned_from_the_forecast_before(spark, base):
    f = load_forecasts(spark, base).toPandas()
    f["origin"], f["target_date"] = pd.to_datetime(f["origin"]), pd.to_datetime(f["target_date"])
    step = ["series_id", "target", "origin", "step"]
    wide = f[f["model"].isin(MEMBERS)].pivot(index=step, columns="model", values="prediction")
    wide = wide.join(f.groupby(step)[["actual", "target_date"]].max()).dropna().reset_index()
    want = {}
    for (series, target, origin), own in wide.groupby(step[:3]):
        known = wide[(wide["series_id"] == series) & (wide["target"] == target) & (wide["origin"] < origin) & (wide["target_date"] <= origin + pd.offsets.MonthEnd(0))]
        if known.empty:
            continue
        known = known[known["origin"] == known["origin"].max()].sort_values("step")
        n = len(known)
        recency = 0.5 + 0.5 * np.arange(n) / max(n - 1, 1)
        score = np.array([np.mean((recency * (known["actual"] - known[m]).abs())[-3:]) for m in MEMBERS])
        learned = (score == 0) / max(1, (score == 0).sum()) if (score == 0).any() else (1 / score) / (1 / score).sum()
        for scheme, weights in (("dynamic", learned), ("fixed", [0.5, 0.25, 0.25]), ("equal", [1 / 3] * 3)):
            rmse = np.sqrt(np.mean((own["actual"] - sum(w * own[m] for w, m in zip(weights, MEMBERS))) ** 2))
            want[series, target, origin, scheme] = (known["origin"].iloc[0], n, *weights, len(own), rmse)
    got = blend_weight_backtest(spark, base).toPandas()
    assert len(got) == len(want) > 0
    for r in got.itertuples(index=False):
        expected = want[r.series_id, r.target, pd.Timestamp(r.origin), r.scheme]
        assert pd.Timestamp(r.learned_from) == expected[0] and np.allclose([r.n_learned, *r[6:11]], expected[1:])
        fixed = want[r.series_id, r.target, pd.Timestamp(r.origin), "fixed"][-1]
        assert np.isclose(r.gain_pct, 100 * (1 - r.rmse / fixed))


def test_change_column_correlations(spark, base):
    got = change_column_correlations(spark, base).toPandas()
    assert (got.groupby("series_id").size() == 199).all()
    levels = ["overall_index", "broad_money_m2", "food_and_beverage"]
    panel = load_panel(spark, base, value_cols=levels, carry_cols=()).toPandas().sort_values(KEYS)
    for series, g in panel.groupby("series_id"):
        level = g.set_index("date")[levels].astype(float).ffill()
        m = 100 * (level / level.shift().replace(0, np.nan) - 1)
        y = m["overall_index"]
        food = m["food_and_beverage"]
        columns = {
            "broad_money_m2_mom_lag_3": m["broad_money_m2"].shift(3), "broad_money_m2_mom_vol6": m["broad_money_m2"].rolling(6).std(), "food_and_beverage_mom_ma3": food.rolling(3).mean(),
            "food_and_beverage_mom_acceleration": food.diff().diff(), "food_and_beverage_mom_roc": food.ffill() / food.ffill().shift().replace(0, np.nan) - 1,
        }
        for name, x in columns.items():
            both = pd.DataFrame({"x": x.ffill().bfill(), "y": y.ffill().bfill()}).dropna()
            r = got[(got["series_id"] == series) & (got["column"] == name)].iloc[0]
            assert r["n"] == len(both)
            if len(both) > 1 and both.nunique().min() > 1:
                assert np.isclose(r["corr"], both.corr().iloc[0, 1], atol=1e-6), (series, name)
            else:
                assert pd.isna(r["corr"])
