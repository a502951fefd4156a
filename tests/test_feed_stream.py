"""Streaming feed ingest: files arrive in two waves, the second run resumes from the checkpoint.

The streamed tables must equal the batch answer over all cells, with cells
repeated across files counted once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast.operators import feed as fd
from panelcast.sources import read_catalog, read_feed_cells
from panelcast.streaming.feed_ingest import FeedIngestPaths, read_cells, read_latest, read_quarantine, run_feed_ingest
from panelcast.streaming.latest_kpis import merge_cells, read_latest_kpis, run_latest_kpis


def _sorted(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_stream_resumes_and_matches_batch(spark, root, tmp_path):
    base = f"{root}/odd"
    cells = read_feed_cells(spark, base)
    catalog = read_catalog(spark, base)
    # Arrival waves ordered by delivery batch; the last wave also repeats some earlier cells.
    ordered = cells.withColumn("_wave", F.ntile(6).over(Window.orderBy("batch_id", "cell_id")))
    source = tmp_path / "feed"
    for wave in range(1, 7):
        part = ordered.where(F.col("_wave") == wave).drop("_wave")
        if wave == 6:
            part = part.unionByName(ordered.where(F.col("_wave") == 1).drop("_wave").limit(200))
        part.coalesce(1).write.parquet(str(source / f"wave={wave:02d}_files"))
    paths = FeedIngestPaths(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ckpt"))

    # First run sees only the first three waves, as if the job stopped there.
    staged = tmp_path / "incoming"
    staged.mkdir()
    import shutil

    def stage(wave):
        for f in (source / f"wave={wave:02d}_files").glob("*.parquet"):
            shutil.copy(f, staged / f"w{wave:02d}-{f.name}")

    for wave in (1, 2, 3):
        stage(wave)
    run_feed_ingest(spark, str(staged), catalog, paths, max_files_per_trigger=1)
    run_latest_kpis(spark, str(staged), catalog, paths, max_files_per_trigger=2)
    for wave in (4, 5, 6):
        stage(wave)
    run_feed_ingest(spark, str(staged), catalog, paths, max_files_per_trigger=1)
    run_latest_kpis(spark, str(staged), catalog, paths)

    parsed = fd.parse_cells(fd.distinct_cells(cells), catalog)
    keys = ["series_id", "indicator", "month"]
    got = _sorted(read_latest(spark, paths), keys)
    want = _sorted(fd.latest_valid_cells(parsed), keys)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)

    qkeys = ["batch_id"]
    pd.testing.assert_frame_equal(
        _sorted(fd.batch_quality(read_cells(spark, paths)), qkeys), _sorted(fd.batch_quality(parsed), qkeys), check_dtype=False
    )
    kpi_keys = ["series_id", "indicator"]
    pd.testing.assert_frame_equal(
        _sorted(read_latest_kpis(spark, paths), kpi_keys), _sorted(fd.latest_with_previous(fd.latest_valid_cells(parsed)), kpi_keys), check_dtype=False
    )
    assert read_quarantine(spark, paths).count() == fd.quarantine_rows(parsed).count()


def test_late_cells_correct_the_kpis(spark, root, tmp_path):
    """Made-up cells: a month arrives, then an earlier one, then a withdrawal of the last."""
    catalog = read_catalog(spark, f"{root}/sf0.001")
    paths = FeedIngestPaths(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ckpt"))
    seen = []
    for k, (period, value) in enumerate([("2024-03", "7"), ("2024-01", "5"), ("2024-03", "n/a"), ("2024-01", "..")]):
        row = spark.createDataFrame([(k, k, "S", "usd", period, value, f"2024-05-0{k + 1}")], "cell_id long, batch_id long, series_id string, indicator string, period string, value string, at string")
        row.select("cell_id", "batch_id", "series_id", "indicator", "period", "value", F.col("at").cast("timestamp").alias("received_at")).write.mode("append").parquet(str(tmp_path / "feed"))
        run_latest_kpis(spark, str(tmp_path / "feed"), catalog, paths)
        seen.append([(str(r["month"]), r["value"], r["change"]) for r in read_latest_kpis(spark, paths).collect()])
    assert seen == [[("2024-03-01", 7.0, None)], [("2024-03-01", 7.0, 2.0)], [("2024-01-01", 5.0, None)], []]


class _State:
    """Keeps what the last call left, as a stream does."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_a_series_keeps_all_its_indicators_in_one_state():
    state, kpis = _State(), []
    for indicator, month, number in [(["usd", "gold", "usd"], [1, 1, 2], [1.0, 5.0, 3.0]), (["usd"], [1], [2.0]), (["gold"], [1], [None])]:
        n = len(month)
        cells = pd.DataFrame({"indicator": indicator, "month": month, "received": [len(kpis)] * n, "cell_id": range(n), "number": pd.Series(number, dtype=float)})
        (out,) = merge_cells(("a",), iter([cells]), state)
        kpis.append([tuple(None if pd.isna(x) else x for x in row) for row in out.itertuples(index=False)])
    assert kpis == [
        [("a", "usd", 2, 3.0, 1, 1.0), ("a", "gold", 1, 5.0, None, None)],
        [("a", "usd", 2, 3.0, 1, 2.0)],
        [("a", "gold", None, None, None, None)],
    ]
