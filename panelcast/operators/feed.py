"""Cell-level operators of the raw value feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.feed import normalised_indicator, parse_month, parse_number

CELL_KEY = ("series_id", "indicator", "month")


def parse_cells(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed cells: normalised indicator (NULL unless a catalog indicator), month, number and flags.

    Keeps the original columns and adds ``indicator_norm``, ``month``,
    ``number``, ``ind_ok``, ``month_ok`` and ``valid``.  The catalog join is
    an equi-join on the name; its side is the fixed catalog, so Spark's size
    check plans it as a broadcast.
    """
    names = catalog.select(F.col("indicator").alias("_cat")).distinct()
    out = cells.withColumns(
        {"_norm": normalised_indicator("indicator"), "month": parse_month("period"), "number": parse_number("value")}
    )
    out = out.join(names, out["_norm"] == names["_cat"], "left")
    return out.withColumns(
        {
            "ind_ok": F.col("_cat").isNotNull(),
            "month_ok": F.col("month").isNotNull(),
            "indicator_norm": F.col("_cat"),
        }
    ).withColumn("valid", F.col("ind_ok") & F.col("month_ok")).drop("_norm", "_cat")


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Cells that cannot be placed, with the reason and their original text."""
    reason = F.when(~F.col("ind_ok"), "bad_indicator").otherwise("bad_period")
    return parsed.where(~F.col("valid")).select(
        "cell_id", "batch_id", "series_id", "indicator", "period", "value", "received_at", reason.alias("reason")
    )


def latest_valid_cells(parsed: DataFrame) -> DataFrame:
    """Per series, indicator and month, the valid cell with the latest arrival (ties: highest ``cell_id``).

    A grouped ``max_by``: partial aggregation collapses repeats and older
    cells before the shuffle.
    """
    chosen = parsed.where("valid").groupBy("series_id", F.col("indicator_norm").alias("indicator"), "month").agg(
        F.max_by(
            F.struct(F.col("number").alias("value"), F.col("received_at").alias("received_at"), F.col("cell_id").alias("cell_id")),
            F.struct("received_at", "cell_id"),
        ).alias("_c")
    )
    return chosen.select("series_id", "indicator", "month", "_c.value", "_c.received_at", "_c.cell_id")


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per ``cell_id`` (repeated cells are exact copies)."""
    rest = [c for c in cells.columns if c != "cell_id"]
    return cells.groupBy("cell_id").agg(*[F.any_value(c).alias(c) for c in rest])


def batch_quality(parsed: DataFrame) -> DataFrame:
    """Per delivery batch: cells, placed, bad indicator, bad period and placed cells without a number."""
    return parsed.groupBy("batch_id").agg(
        F.count("*").alias("n_cells"),
        F.count_if("valid").alias("n_valid"),
        F.count_if(~F.col("ind_ok")).alias("n_bad_indicator"),
        F.count_if(F.col("ind_ok") & ~F.col("month_ok")).alias("n_bad_period"),
        F.count_if(F.col("valid") & F.col("number").isNull()).alias("n_no_number"),
    )


def latest_with_previous(latest: DataFrame) -> DataFrame:
    """Per series and indicator: the latest month with a number, its value and the previous month's."""
    from pyspark.sql import Window

    numbered = latest.where(F.col("value").isNotNull())
    w = Window.partitionBy("series_id", "indicator").orderBy("month")
    out = numbered.withColumns(
        {"prev_month": F.lag("month", 1).over(w), "prev_value": F.lag("value", 1).over(w), "_is_last": F.lead("month", 1).over(w).isNull()}
    ).where("_is_last")
    return out.select("series_id", "indicator", "month", "value", "prev_month", "prev_value", (F.col("value") - F.col("prev_value")).alias("change"))
