"""Streaming comparison of exported forecasts with the changes that the feed delivers.

Each micro-batch adds its latest cells to a change log and then settles anew
every forecast whose realised change they touch: a month's number moves the
change of that month and of the month after.  Settled rows are appended with
the batch's number and readers take the newest one of each forecast, so late
and revised cells correct earlier results, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.expressions import pct_change
from panelcast.operators.feed import latest_valid_cells, parse_cells
from panelcast.operators.forecasts import RUN
from panelcast.streaming.feed_ingest import FeedIngestPaths, feed_stream, read_latest

FORECAST = [*RUN, "step"]


def realised_changes(latest: DataFrame) -> DataFrame:
    """Percent change of each cell's number from the same indicator's number of the calendar month before."""
    cells = latest.select("series_id", "indicator", "month", F.col("value").alias("number"))
    before = cells.select("series_id", "indicator", F.add_months("month", 1).alias("month"), F.col("number").alias("base"))
    both = cells.join(before, ["series_id", "indicator", "month"])
    return both.select("series_id", "indicator", "month", pct_change("number", "base").alias("realised")).where(F.col("realised").isNotNull())


def settle(forecasts: DataFrame, realised: DataFrame) -> DataFrame:
    """Forecasts with their realised change, error and whether it lies inside the interval; NULL while none is known."""
    target = F.concat("indicator", F.lit("_mom")).alias("target")
    changes = realised.select("series_id", target, "month", "realised")
    rows = forecasts.withColumn("month", F.trunc("target_date", "month")).join(changes, ["series_id", "target", "month"], "left")
    bounded = F.col("lower").isNotNull() & F.col("upper").isNotNull()
    return rows.select(
        *FORECAST, "target_date", "prediction", "realised", (F.col("realised") - F.col("prediction")).alias("error"),
        F.when(bounded, F.col("realised").between(F.col("lower"), F.col("upper"))).alias("inside"),
    )


def run_forecast_monitor(
    spark: SparkSession, source: str, catalog: DataFrame, forecasts: DataFrame, paths: FeedIngestPaths, max_files_per_trigger: int | None = None
) -> None:
    """Settle ``forecasts`` against the feed files at ``source`` until the input is drained."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cells = latest_valid_cells(parse_cells(batch, catalog)).withColumn("batch", F.lit(batch_id))
        cells.write.mode("append").partitionBy("batch").parquet(paths.latest_changes)
        arrived = spark.read.parquet(paths.latest_changes).where(F.col("batch") == batch_id)
        months = F.explode(F.array("month", F.add_months("month", 1))).alias("month")
        touched = arrived.select("series_id", F.concat("indicator", F.lit("_mom")).alias("target"), months).distinct()
        due = forecasts.withColumn("month", F.trunc("target_date", "month")).join(touched, ["series_id", "target", "month"], "left_semi")
        result = settle(due.drop("month"), realised_changes(read_latest(spark, paths)))
        result.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(f"{paths.output}/settled")

    writer = feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write_batch)
    writer.option("checkpointLocation", f"{paths.checkpoint}/monitor").trigger(availableNow=True).start().awaitTermination()


def read_settled(spark: SparkSession, paths: FeedIngestPaths) -> DataFrame:
    """Each forecast's newest result, where its realised change is known."""
    rows = spark.read.parquet(f"{paths.output}/settled")
    rest = [c for c in rows.columns if c not in (*FORECAST, "batch")]
    newest = rows.groupBy(*FORECAST).agg(F.max_by(F.struct(*rest), "batch").alias("row"))
    return newest.select(*FORECAST, "row.*").where(F.col("realised").isNotNull())
