"""The clamp folds against a plain loop over random runs, including odd ones."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from panelcast.operators import forecasts as fc


def _vol_clamp(ps):
    if any(p is None for p in ps):
        return [None] * len(ps)
    out = []
    for i, p in enumerate(ps):
        if i == 0:
            out.append(p)
        elif i == 1:
            out.append(min(max(p, out[0] - 1.0), out[0] + 2.0))
        else:
            recent = out[max(0, i - 3):i]
            m = sum(recent) / len(recent)
            v = math.sqrt(sum((x - m) ** 2 for x in recent) / len(recent))
            out.append(min(max(p, out[-1] + max(-1.0, -2.0 * v)), out[-1] + min(2.0, 2.0 * v)))
    return out


def _step_clamp(start, ps):
    out, prev = [], start
    for p in ps:
        prev = None if (prev is None or p is None) else min(max(p, prev - 1.0), prev + 1.5)
        out.append(prev)
    return out


def _runs(seed=4, n=60):
    rng = np.random.default_rng(seed)
    rows = []
    for r in range(n):
        length = int(rng.integers(1, 25))
        steps = sorted(rng.choice(np.arange(1, 30), size=length, replace=False).tolist())
        start = None if r % 7 == 0 else float(rng.normal())
        for s in steps:
            p = None if (r % 11 == 3 and s == steps[-1]) else float(rng.normal(scale=3.0))
            rows.append(("S", "m", "t", dt.date(2023, 5, 1) + dt.timedelta(days=r), int(s), p, start))
    return pd.DataFrame(rows, columns=["series_id", "model", "target", "origin", "step", "prediction", "start"])


def test_clamps_match_a_plain_loop(spark):
    pdf = _runs()
    df = spark.createDataFrame(pdf)
    vol = fc.volatility_clamp(df.drop("start")).toPandas()
    stp = fc.step_clamp(df).toPandas()
    for origin, run in pdf.groupby("origin"):
        run = run.sort_values("step")
        ps = [None if pd.isna(p) else p for p in run["prediction"]]
        start = run["start"].iloc[0]
        want_v = _vol_clamp(ps)
        want_s = _step_clamp(None if pd.isna(start) else start, ps)
        got_v = vol[vol.origin == origin].sort_values("step")["clamped"].tolist()
        got_s = stp[stp.origin == origin].sort_values("step")["clamped"].tolist()
        for w, g in zip(want_v + want_s, got_v + got_s):
            assert (w is None and (g is None or pd.isna(g))) or abs(w - g) < 1e-9
