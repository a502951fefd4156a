"""Selection, alignment, stacking and CSV round trips; column counts of the feature recipes."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import types as T

from panelcast.catalog import CHANGE_INDICATORS, INDICATORS
from panelcast.operators import columns as cols
from panelcast.plans.features import jobs as features


@pytest.fixture()
def small(spark):
    pdf = pd.DataFrame(
        {
            "series_id": ["A", "A", "B"],
            "date": [dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 1, 1)],
            "x_mom": [1.0, None, 3.0],
            "y": [0.5, 0.7, None],
            "label": ["p", "q", "r"],
        }
    )
    return spark.createDataFrame(pdf)


def test_select_features(small):
    assert cols.select_features(small, pattern="_mom$").columns == ["series_id", "date", "x_mom"]
    assert cols.select_features(small, numeric_only=True, exclude=["y"]).columns == ["series_id", "date", "x_mom"]
    assert cols.select_features(small, groups={"g": ["y", "absent"]}, group_names=["g"]).columns == ["series_id", "date", "y"]
    with pytest.raises(ValueError):
        cols.select_features(small, columns=["absent"], skip_missing=False)


def test_filters_alignment_and_stacking(small):
    assert cols.filter_date_range(small, "2020-02-01").count() == 1
    assert cols.drop_incomplete_rows(small, ["x_mom", "y"]).count() == 1
    right = small.select("series_id", "date", "y").where("series_id = 'B'").withColumnRenamed("y", "z")
    aligned = cols.align_feature_sets(small.select("series_id", "date", "x_mom"), right)
    assert aligned.count() == 3 and set(aligned.columns) == {"series_id", "date", "x_mom", "z"}
    stacked = cols.stack_model_results({"m1": small.select("series_id"), "m2": small.select("series_id", "y")})
    assert stacked.columns[0] == "model" and stacked.count() == 6


def test_feature_recipes_add_their_columns(spark, root):
    base = f"{root}/sf0.001"
    full = features.build_feature_table(spark, base)
    assert len(full.columns) == 2 + len(INDICATORS) + 227
    assert len([c for c in full.columns if c.endswith("_mom")]) == len(CHANGE_INDICATORS)
    grouped = features.feature_table_grouped(spark, base)
    assert len(grouped.columns) == 2 + 9 + 81


def test_positional_alignment(spark):
    from panelcast.operators.forecasts import align_by_position

    actual = spark.createDataFrame(
        pd.DataFrame(
            {
                "series_id": ["A"] * 5,
                "target": ["t"] * 5,
                "date": [dt.date(2020, m, 1) for m in range(1, 6)],
                "value": [1.0, 2.0, 3.0, 4.0, 5.0],
            }
        )
    )
    fc = spark.createDataFrame(
        pd.DataFrame({"series_id": ["A"] * 2, "model": ["m"] * 2, "target": ["t"] * 2, "origin": [dt.date(2020, 5, 1)] * 2, "step": [1, 2]})
    )
    out = align_by_position(fc, actual).toPandas().sort_values("step")
    # A two-step run is scored against the two latest actual rows.
    assert out["positional_actual"].tolist() == [4.0, 5.0]


def test_forward_only_fill_takes_nothing_from_later_rows(spark):
    from panelcast.operators.features import fill_forward_backward

    pdf = pd.DataFrame(
        {"series_id": ["A"] * 4, "date": [dt.date(2020, m, 1) for m in range(1, 5)], "x": [None, 2.0, None, 4.0]}
    )
    df = spark.createDataFrame(pdf)
    both = fill_forward_backward(df, ["x"]).toPandas().sort_values("date")["x"].tolist()
    fwd = fill_forward_backward(df, ["x"], backward=False).toPandas().sort_values("date")["x"].tolist()
    assert both == [2.0, 2.0, 2.0, 4.0]
    assert pd.isna(fwd[0]) and fwd[1:] == [2.0, 2.0, 4.0]
