"""Calendar profiles on small made-up panels."""

import datetime as dt
import re

import pytest

from panelcast.plans.stats import jobs
from panelcast.sources.tables import MONTHS_SCHEMA


@pytest.mark.parametrize("period", ["month", "year"])
def test_profile_groups_of_a_series_stay_in_one_task(spark, tmp_path, period):
    """Only panel rows are moved between tasks, never the rows for each indicator."""
    rows = [(k, "A", "X", dt.date(2020 + k, 1, 31), dt.datetime(2024, 1, 1), *[float(k)] * (len(MONTHS_SCHEMA) - 5)) for k in range(3)]
    spark.createDataFrame(rows, MONTHS_SCHEMA).write.parquet(f"{tmp_path}/indicator_months.parquet")
    profile = {"month": jobs.monthly_profile, "year": jobs.yearly_profile}[period](spark, str(tmp_path))
    plan = profile._jdf.queryExecution().executedPlan().toString()
    moved = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert moved and not any("indicator" in keys for keys in moved)
    found = {(r[period], r["n"], r["mean"]) for r in profile.collect()}
    assert found == ({(1, 3, 1.0)} if period == "month" else {(2020 + k, 1, float(k)) for k in range(3)})


def test_profile_holds_one_group_for_all_indicators(spark, tmp_path):
    spark.createDataFrame([], MONTHS_SCHEMA).write.parquet(f"{tmp_path}/indicator_months.parquet")
    plan = jobs.yearly_profile(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    groups = re.findall(r"Aggregate\(keys=\[(.*?)\]", plan)
    assert any("year" in keys for keys in groups) and not any("indicator" in keys for keys in groups)
