"""Indicator CSV files, delivered as a table of lines or in folders, read into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.feed import DATE_PATTERN, parse_number, strip
from panelcast.sources.series_files import SeriesFiles
from panelcast.sources.tables import read_table

FILE_INDICATORS = (
    "overall_index", "food_and_beverage", "non_food_and_services", "wholesale_price_index", "indian_cpi", "broad_money_m2",
    "domestic_credit", "private_sector_credit", "policy_rate", "usd", "crude_oil_prices", "global_food_price_index",
)

# A comma and the field after it: quoted (with doubled quotes inside) or plain.  No step backtracks.
FIELD_PATTERN = r',(\s*+"[^"]*+(?:""[^"]*+)*+"?[^,]*+|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, trimmed, without the quotes around them."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), F.lit(1))
    return F.transform(found, lambda f: strip(F.regexp_replace(strip(f), '^"|"$', "")))


def scan_series_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' rows from its processed file if there is one, else from its raw file.

    A file exists if its header line does.  Fields are placed by header name;
    a column that a file lacks, or a line that ends early, gives NULL.  A series
    is bounded by its months, so one window per series finds its file.
    """
    lines = read_table(spark, base_dir, "series_file_lines")
    lines = lines.groupBy("series_id", "folder", "line_no").agg(F.max("line").alias("line"))
    series = Window.partitionBy("series_id")
    header = {f: F.max(F.when((F.col("folder") == f) & (F.col("line_no") == 1), F.col("line"))).over(series) for f in ("processed", "raw")}
    chosen = lines.withColumns(header).where(
        (F.col("line_no") > 1) & (F.col("folder") == F.when(F.col("processed").isNotNull(), "processed").when(F.col("raw").isNotNull(), "raw"))
    )
    return typed_lines(chosen.withColumn("header", F.coalesce("processed", "raw")))


def read_series_folders(spark: SparkSession, processed: str, raw: str) -> DataFrame:
    """Like :func:`scan_series_csv`, from two folders of files named ``<series_id>.csv``.

    The file of a series is chosen when the read is planned, so nothing is shuffled.
    A filter on ``series_id`` opens only the files it names; Spark's setting for that
    is turned on for the session, since plans are made later.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SeriesFiles)
    return typed_lines(spark.read.format("series_files").options(processed=processed, raw=raw).load())


def typed_lines(lines: DataFrame) -> DataFrame:
    """``series_id, line_no, folder``, the date and the indicators of each ``line`` with a real date, placed by ``header``."""
    rows = lines.select("series_id", "line_no", "folder", csv_fields(F.col("header")).alias("names"), csv_fields(F.col("line")).alias("fields"))

    def field(name: str) -> Column:
        return F.get("fields", F.array_position("names", name).cast("int") - 1)

    date = F.when(field("date").rlike(DATE_PATTERN), field("date").try_cast("date"))
    return rows.select("series_id", "line_no", "folder", date.alias("date"), *[parse_number(field(c)).alias(c) for c in FILE_INDICATORS]).where(
        F.col("date").isNotNull()
    )
