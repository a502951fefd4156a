"""Distributed exact quantiles against pandas: groups of all sizes, and a heavily repeated value."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelcast.operators.quantiles import exact_group_quantiles

PROBS = [0.0, 0.025, 0.25, 0.5, 0.75, 0.975, 1.0]


def test_exact_group_quantiles_match_pandas(spark):
    rng = np.random.default_rng(7)
    # A third of the largest group's values are the same number; the others
    # have 1 to 60 values, or a few thousand.
    groups = {"big": np.where(rng.random(150000) < 0.34, 0.0, rng.normal(size=150000)), "whole": rng.integers(0, 5, 41).astype(float)}
    groups |= {f"n{n:04d}": rng.normal(size=n) for n in [*range(1, 61), 999, 2001, 4000]}
    pdf = pd.DataFrame({"g": np.repeat(list(groups), [len(x) for x in groups.values()]), "v": np.concatenate(list(groups.values()))})
    pdf.loc[5, "v"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("v", F.nanvl("v", F.lit(None)))
    got = exact_group_quantiles(df, ["g"], "v", PROBS).toPandas().set_index("g").sort_index()
    want = pdf.dropna().groupby("g")["v"].quantile(PROBS).unstack().sort_index()
    assert list(got.index) == list(want.index)
    assert np.allclose(got.to_numpy(), want.to_numpy())
    nearest = exact_group_quantiles(df, ["g"], "v", [0.5], ["mid"], nearest_rank=True).toPandas().set_index("g")["mid"]
    for g, x in pdf.dropna().groupby("g")["v"]:
        rank = np.flatnonzero(np.sort(x) == nearest[g])
        assert len(rank) and np.abs(rank - 0.5 * (len(x) - 1)).min() <= 0.5
