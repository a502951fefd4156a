"""Jobs over the raw value feed: typed values, quarantine, quality, corrections and streaming ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import INDICATORS
from panelcast.operators import feed as fd
from panelcast.plans.common import load_panel
from panelcast.session import table_folder
from panelcast.sources import read_catalog, read_feed_cells, write_table
from panelcast.sources.tables import table_path
from panelcast.streaming.feed_ingest import FeedIngestPaths, read_cells, read_latest, run_feed_ingest
from panelcast.streaming.latest_kpis import read_latest_kpis, run_latest_kpis

# Bounds a micro-batch of the feed streams, whatever has piled up.
FILES_PER_BATCH = 256


def parsed_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct feed cell with its parsed indicator, month and number."""
    return fd.parse_cells(fd.distinct_cells(read_feed_cells(spark, base_dir)), read_catalog(spark, base_dir))


def coerce_feed_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed values of the feed: normalised indicator, month and number per cell, and whether it can be placed."""
    p = parsed_cells(spark, base_dir)
    return p.select(
        "cell_id", "series_id", F.col("indicator_norm").alias("indicator"), "month", F.col("number").alias("value"), "valid"
    )


def feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table of the feed ingest, replacing an earlier run's, read back."""
    path = table_folder(spark, "feed_quarantine", base_dir)
    return spark.read.parquet(write_table(fd.quarantine_rows(parsed_cells(spark, base_dir)), path))


def apply_feed_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the feed's latest valid values into the panel, cell by cell; the later arrival wins.

    The merged cells replace the table that an earlier run left, and are read back.
    """
    panel = load_panel(spark, base_dir, carry_cols=("released_at",))
    panel_cells = panel.unpivot(["series_id", "date", "released_at"], list(INDICATORS), "indicator", "value")
    catalog = read_catalog(spark, base_dir).select("indicator")
    panel_cells = panel_cells.join(catalog, "indicator", "left_semi")
    feed = fd.latest_valid_cells(parsed_cells(spark, base_dir)).select(
        "series_id", F.col("month").alias("date"), "indicator", F.col("value").alias("f_value"), "received_at"
    )
    merged = panel_cells.join(feed, ["series_id", "date", "indicator"], "full")
    feed_wins = F.col("released_at").isNull() | (F.col("received_at").isNotNull() & (F.col("received_at") > F.col("released_at")))
    out = merged.select(
        "series_id", "date", "indicator",
        F.when(feed_wins, F.col("f_value")).otherwise(F.col("value")).alias("value"),
        F.when(feed_wins, "feed").otherwise("panel").alias("source"),
        F.when(feed_wins, F.col("received_at")).otherwise(F.col("released_at")).alias("updated_at"),
    )
    path = table_folder(spark, "panel_cells", base_dir)
    return spark.read.parquet(write_table(out, path))


def feed_stream_paths(spark: SparkSession, name: str, base_dir: str) -> FeedIngestPaths:
    """The lasting place of a feed stream, where a later run goes on."""
    root = table_folder(spark, name, base_dir)
    return FeedIngestPaths(output=f"{root}/tables", checkpoint=f"{root}/checkpoints")


def ingest_feed_stream(spark: SparkSession, base_dir: str, sinks: tuple[str, ...]) -> FeedIngestPaths:
    """Ingest what has arrived in the feed table under ``base_dir`` since the last run with the same sinks."""
    paths = feed_stream_paths(spark, "feed_stream_" + "_".join(sinks), base_dir)
    run_feed_ingest(spark, table_path(base_dir, "feed_cells"), read_catalog(spark, base_dir), paths, FILES_PER_BATCH, sinks=sinks)
    return paths


def stream_feed_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest valid value per series, indicator and month, as maintained by the streaming ingest."""
    return read_latest(spark, ingest_feed_stream(spark, base_dir, sinks=("latest",)))


def stream_latest_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series and indicator, the latest month's value and its change from the month before, kept in stream state."""
    paths = feed_stream_paths(spark, "latest_kpis_by_series", base_dir)
    run_latest_kpis(spark, table_path(base_dir, "feed_cells"), read_catalog(spark, base_dir), paths, FILES_PER_BATCH)
    return read_latest_kpis(spark, paths)


def stream_feed_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery batch, cells received, placed, quarantined and without a number, from the streamed cell log."""
    return fd.batch_quality(read_cells(spark, ingest_feed_stream(spark, base_dir, sinks=("cells",))))
