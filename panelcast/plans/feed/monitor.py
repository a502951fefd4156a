"""The forecast monitor: exported forecasts against the changes that the feed delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.plans.common import load_forecasts
from panelcast.plans.feed.jobs import FILES_PER_BATCH
from panelcast.session import output_folder
from panelcast.sources import read_catalog
from panelcast.sources.tables import table_path
from panelcast.streaming.feed_ingest import FeedIngestPaths
from panelcast.streaming.forecast_monitor import read_settled, run_forecast_monitor


def stream_forecast_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every forecast whose realised change the feed has delivered, its error and whether the interval held."""
    root = output_folder(spark, "forecast_monitor")
    paths = FeedIngestPaths(output=f"{root}/tables", checkpoint=f"{root}/checkpoints")
    forecasts = load_forecasts(spark, base_dir, F.col("prediction").isNotNull())
    run_forecast_monitor(spark, table_path(base_dir, "feed_cells"), read_catalog(spark, base_dir), forecasts, paths, FILES_PER_BATCH)
    return read_settled(spark, paths)
