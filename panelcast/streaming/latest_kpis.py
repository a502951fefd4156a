"""The latest value of every series and indicator, kept in stream state.

The state of a series holds, for each indicator, the latest valid cell of each month:
at most one entry for every indicator and month of the panel's span.  Each
micro-batch merges its cells into the series that they touch and sends on the KPIs
of their indicators alone, so a late cell corrects a KPI, or an earlier month's
value, without a look at the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelcast.operators.feed import parse_cells
from panelcast.streaming.feed_ingest import FeedIngestPaths, feed_stream

STATE = "indicators array<string>, places array<bigint>, months array<bigint>, received array<bigint>, cells array<bigint>, numbers array<double>"
KPI = "series_id string, indicator string, month bigint, value double, prev_month bigint, prev_value double"


def merge_cells(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the latest cell of each indicator and month; send each indicator's last month with a number, and the one before it."""
    names, *known = state.get if state.exists else [[]] * 6
    cells = pd.concat(batches)
    codes, found = pd.factorize(cells["indicator"])
    names = list(dict.fromkeys([*names, *found]))
    touched = np.array([names.index(x) for x in found])
    new = [touched[codes], *(cells[c].to_numpy() for c in ("month", "received", "cell_id", "number"))]
    types = [np.int64] * 4 + [float]
    places, months, received, ids, numbers = (np.concatenate([np.array(a, t), b.astype(t)]) for a, b, t in zip(known, new, types))
    order = np.lexsort((ids, received, months, places))
    changes = (places[order][1:] != places[order][:-1]) | (months[order][1:] != months[order][:-1])
    last = order[np.append(changes, True)]
    state.update((names, *(x[last].tolist() for x in (places, months, received, ids, numbers))))
    shown = last[~np.isnan(numbers[last])]
    starts, ends = (np.searchsorted(places[shown], touched, side) for side in ("left", "right"))
    rows = []
    for name, start, end in zip(found, starts, ends):
        pairs = [(int(months[k]), float(numbers[k])) for k in shown[start:end][::-1][:2]] + [(None, None)] * 2
        rows.append((*key, name, *pairs[0], *pairs[1]))
    out = pd.DataFrame(rows, columns=["series_id", "indicator", "month", "value", "prev_month", "prev_value"])
    yield out.astype({"month": "Int64", "prev_month": "Int64", "value": float, "prev_value": float})


def run_latest_kpis(spark: SparkSession, source: str, catalog: DataFrame, paths: FeedIngestPaths, max_files_per_trigger: int | None = None) -> None:
    """Bring the KPIs up to date with the files that have arrived at ``source`` since the last run."""
    cells = parse_cells(feed_stream(spark, source, max_files_per_trigger), catalog).where("valid")
    cells = cells.select(
        "series_id", F.col("indicator_norm").alias("indicator"), F.unix_date("month").cast("long").alias("month"),
        F.unix_micros("received_at").alias("received"), "cell_id", "number",
    )
    kpis = cells.groupBy("series_id").applyInPandasWithState(merge_cells, KPI, STATE, "update", GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number)).write.mode("append").parquet(f"{paths.output}/kpis")

    query = kpis.writeStream.foreachBatch(write_batch).outputMode("update").option("checkpointLocation", f"{paths.checkpoint}/kpis")
    query.trigger(availableNow=True).start().awaitTermination()


def read_latest_kpis(spark: SparkSession, paths: FeedIngestPaths) -> DataFrame:
    """Every KPI as its last update left it; one whose only numbers were withdrawn is gone."""
    updates = spark.read.schema(f"{KPI}, batch int").parquet(f"{paths.output}/kpis")
    value = F.struct("month", "value", "prev_month", "prev_value")
    last = updates.groupBy("series_id", "indicator").agg(F.max_by(value, "batch").alias("k")).where("k.month IS NOT NULL")
    return last.select(
        "series_id", "indicator", F.date_from_unix_date(F.col("k.month").cast("int")).alias("month"), "k.value",
        F.date_from_unix_date(F.col("k.prev_month").cast("int")).alias("prev_month"), "k.prev_value",
        (F.col("k.value") - F.col("k.prev_value")).alias("change"),
    )
