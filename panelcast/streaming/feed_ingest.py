"""Streaming ingest of the raw value feed.

The feed is read with ``readStream`` and an explicit schema.  One streaming
query handles each micro-batch in ``foreachBatch``:

1. repeated cells are dropped (a shuffle by ``cell_id``, which also spreads
   the batch over the cluster before the text is parsed);
2. indicator, month and number are parsed and checked against the catalog;
3. three append-only sinks are written: the parsed cell log, the quarantine
   of cells that cannot be placed, and the batch's latest valid cell per
   series, indicator and month (a partial ``max_by`` over the batch).

The latest table is the ``max_by`` over that change log.  Because ``max_by``
over ``(received_at, cell_id)`` is associative and idempotent, the result is
the same whatever the arrival order or batch sizes, and a micro-batch that is
replayed after a failure changes nothing; cells are read back once per
``cell_id``.  Offsets are checkpointed, so a stopped job resumes where it
left off.  No state store is kept, so nothing grows with the number of keys
ever seen, and nothing is ever deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.feed import distinct_cells, latest_valid_cells, parse_cells, quarantine_rows
from panelcast.sources.tables import FEED_SCHEMA

# The cell log keeps the parsed fields; the original text goes to the quarantine only.
CELL_COLUMNS = (
    "cell_id", "batch_id", "series_id", "received_at", "indicator_norm", "month", "number", "ind_ok", "month_ok", "valid",
)


@dataclass(frozen=True)
class FeedIngestPaths:
    """Locations of one feed ingest: sinks under ``output``, stream offsets under ``checkpoint``."""

    output: str
    checkpoint: str

    @property
    def cells(self) -> str:
        return f"{self.output}/cells"

    @property
    def quarantine(self) -> str:
        return f"{self.output}/quarantine"

    @property
    def latest_changes(self) -> str:
        return f"{self.output}/latest_changes"


def _stream_location(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """The folder to stream and, for a single-file table, the file name to filter on."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return source, None
    return path.getParent().toString(), path.getName()


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files at ``source``, a folder or a single file, as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = _stream_location(spark, source)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def run_feed_ingest(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    paths: FeedIngestPaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    sinks: tuple[str, ...] = ("cells", "latest"),
) -> None:
    """Run the streaming ingest over the feed files at ``source`` until the input is drained.

    ``source`` is a folder of Parquet files (new files are new arrivals) or a
    single Parquet file, which is then streamed from its folder through a
    file-name filter.  ``sinks`` chooses what to write beside the quarantine:
    ``cells`` (cell log) and/or ``latest`` (the change log of latest values).
    """
    raw = feed_stream(spark, source, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_cells(distinct_cells(batch), catalog).persist()
        try:
            quarantine_rows(parsed).write.mode("append").parquet(paths.quarantine)
            if "cells" in sinks:
                parsed.select(*CELL_COLUMNS).write.mode("append").parquet(paths.cells)
            if "latest" in sinks:
                latest_valid_cells(parsed).write.mode("append").parquet(paths.latest_changes)
        finally:
            parsed.unpersist()

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{paths.checkpoint}/feed")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def read_cells(spark: SparkSession, paths: FeedIngestPaths) -> DataFrame:
    """The parsed cell log, one row per ``cell_id``."""
    return distinct_cells(spark.read.parquet(paths.cells))


def read_quarantine(spark: SparkSession, paths: FeedIngestPaths) -> DataFrame:
    """The quarantine table, one row per ``cell_id``."""
    return distinct_cells(spark.read.parquet(paths.quarantine))


def read_latest(spark: SparkSession, paths: FeedIngestPaths) -> DataFrame:
    """The latest valid cell per series, indicator and month: the maximum over the change log."""
    changes = spark.read.parquet(paths.latest_changes)
    chosen = changes.groupBy("series_id", "indicator", "month").agg(
        F.max_by(F.struct("value", "received_at", "cell_id"), F.struct("received_at", "cell_id")).alias("_c")
    )
    return chosen.select("series_id", "indicator", "month", "_c.value", "_c.received_at", "_c.cell_id")
