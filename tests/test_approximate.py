"""Approximate quantiles: each is one of the values near the exact rank; exact fields are exact."""

from __future__ import annotations

import numpy as np
import pandas as pd

from panelcast.catalog import INDICATORS, TARGET
from panelcast.operators import features as feat
from panelcast.plans.common import load_panel
from panelcast.plans.stats import jobs as stats


def _rank_ok(values: np.ndarray, q: float, got: float) -> bool:
    """One of the values, at a rank within 1% of the count of ``q·(n−1)`` or, for
    small groups where no rank is that close, at the nearest rank (half a rank)."""
    s = np.sort(values)
    n = len(s)
    ranks = np.where(s == got)[0]
    return len(ranks) > 0 and np.min(np.abs(ranks - q * (n - 1))) <= max(0.01 * n, 0.5) + 1e-9


def test_approx_describe_series(spark, root):
    base = f"{root}/odd"
    approx = stats.approx_describe_series(spark, base).toPandas().set_index(["series_id", "indicator"]).sort_index()
    exact = stats.describe_series(spark, base).toPandas().set_index(["series_id", "indicator"]).sort_index()
    for c in ("count", "mean", "std", "min", "max"):
        pd.testing.assert_series_equal(approx[c], exact[c], check_exact=False, rtol=1e-9)
    panel = load_panel(spark, base, carry_cols=()).toPandas()
    for (sid, ind), row in approx.iterrows():
        vals = panel.loc[panel.series_id == sid, ind].dropna().to_numpy()
        if len(vals) == 0:
            assert pd.isna(row["q50"])
            continue
        for q, c in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(vals, q, row[c]), (sid, ind, c)
    assert set(approx.index.get_level_values("indicator")) == set(INDICATORS)


def test_approx_cross_section_quantiles(spark, root):
    base = f"{root}/sf0.01"
    got = stats.approx_cross_section_quantiles(spark, base).toPandas()
    panel = feat.with_changes(load_panel(spark, base, value_cols=("overall_index",), carry_cols=()), ["overall_index"]).toPandas()
    for _, row in got.iterrows():
        vals = panel.loc[panel.date == row["date"], TARGET].dropna().to_numpy()
        assert row["n"] == len(vals)
        assert abs(row["mean"] - vals.mean()) < 1e-9
        for q, c in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(vals, q, row[c])
