"""Indicator files in folders, against the same files delivered as a table of lines."""

import pandas as pd
import pytest
from pyspark.sql.datasource import EqualTo, GreaterThan, In

from panelcast.plans.panel.series_files import read_series_folders, scan_series_csv
from panelcast.sources.series_files import SeriesFilesReader


@pytest.fixture(scope="module")
def folders(root, tmp_path_factory):
    """The files of the smallest table, written line by line."""
    place = tmp_path_factory.mktemp("series")
    lines = pd.read_parquet(f"{root}/sf0.001/series_file_lines.parquet").drop_duplicates(["folder", "series_id", "line_no"])
    for folder in ("processed", "raw"):
        (place / folder).mkdir()
    for (folder, series), file in lines.groupby(["folder", "series_id"]):
        text = dict(zip(file["line_no"], file["line"]))
        if 1 in text:
            (place / folder / f"{series}.csv").write_bytes("\n".join(text.get(k, "") for k in range(1, max(text) + 1)).encode())
    return {"processed": str(place / "processed"), "raw": str(place / "raw")}


def test_folders_read_like_the_table_of_lines(spark, root, folders):
    found = read_series_folders(spark, **folders)
    expected = scan_series_csv(spark, f"{root}/sf0.001")
    assert found.schema == expected.schema and "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    keys = ["series_id", "line_no"]
    found, expected = (df.toPandas().sort_values(keys, ignore_index=True) for df in (found, expected))
    assert len(found) and found["folder"].nunique() == 2
    pd.testing.assert_frame_equal(found, expected)


def test_a_filter_on_series_opens_only_their_files(spark, folders):
    whole = read_series_folders(spark, **folders)
    names = sorted(r[0] for r in whole.select("series_id").distinct().collect())
    other = GreaterThan(("line_no",), 3)
    reader = SeriesFilesReader(folders)
    assert list(reader.pushFilters([In(("series_id",), tuple(names[:2])), other, EqualTo(("series_id",), names[1])])) == [other]
    assert [f[0] for p in reader.partitions() for f in p.files] == [names[1]]

    rows = whole.toPandas()
    expected = ((rows["series_id"] == names[1]) & (rows["line_no"] > 3)).sum()
    assert whole.where(f"series_id = '{names[1]}' AND line_no > 3").count() == expected > 0
    assert whole.where("series_id = 'none'").count() == 0


def test_odd_files(spark, tmp_path):
    """Made-up files: a processed file with a header only, an empty one, a missing folder, a byte order mark, quotes."""
    (tmp_path / "processed").mkdir()
    (tmp_path / "raw").mkdir()
    (tmp_path / "processed" / "a.csv").write_text("date,usd\n")
    (tmp_path / "processed" / "b.csv").write_text("")
    (tmp_path / "processed" / "notes.txt").write_text("date,usd\n2020-01-01,5\n")
    (tmp_path / "raw" / "a.csv").write_text("date,usd\n2020-01-01,1\n")
    (tmp_path / "raw" / "b.csv").write_bytes('﻿date,"a, b",usd\r\n2020-01-01,"x, y",2.5\r\n2020-02-30,1,1\r\n2020-03-01\r\n'.encode())
    found = read_series_folders(spark, str(tmp_path / "processed"), str(tmp_path / "raw"))
    rows = found.select("series_id", "folder", "line_no", "usd").orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [("b", "raw", 2, 2.5), ("b", "raw", 4, None)]
    assert read_series_folders(spark, str(tmp_path / "none"), str(tmp_path / "none")).count() == 0
