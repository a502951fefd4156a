"""Explicit schemas and scans of the input tables.

Every scan passes its schema, so Spark never infers one, column pruning and
filter pushdown reach the Parquet reader, and a file with a drifted schema
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.catalog import INDICATORS

MONTHS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("economy_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("released_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name in INDICATORS]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("cell_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("origin", T.DateType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("indicator", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("group_label", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("has_changes", T.BooleanType()),
        T.StructField("basket_weight", T.DoubleType()),
    ]
)

FILE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

IMPORTANCE_SCHEMA = T.StructType(
    [
        T.StructField("importance_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("origin", T.DateType()),
        T.StructField("report", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "indicator_months": MONTHS_SCHEMA,
    "feed_cells": FEED_SCHEMA,
    "model_forecasts": FORECAST_SCHEMA,
    "indicator_catalog": CATALOG_SCHEMA,
    "series_file_lines": FILE_LINES_SCHEMA,
    "model_importances": IMPORTANCE_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: one Parquet dataset per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_indicator_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw monthly releases: one row per delivered release of a series and month."""
    return read_table(spark, base_dir, "indicator_months")


def read_feed_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text feed of single indicator values."""
    return read_table(spark, base_dir, "feed_cells")


def read_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported member forecasts with the actuals known at export."""
    return read_table(spark, base_dir, "model_forecasts")


def read_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixed indicator catalog (one row per indicator column)."""
    return read_table(spark, base_dir, "indicator_catalog")


def read_series_csv(spark: SparkSession, path: str, schema: T.StructType, date_col: str = "date", date_format: str = "yyyy-MM-dd") -> DataFrame:
    """A raw or processed indicator CSV with a header, read with an explicit schema.

    The date column is read as text and parsed with ``date_format``; a
    malformed line fails the read rather than being silently dropped.
    """
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == date_col else f.dataType, f.nullable) for f in schema.fields]
    )
    from pyspark.sql import functions as F

    df = spark.read.schema(text_schema).option("header", True).option("mode", "FAILFAST").csv(path)
    return df.withColumn(date_col, F.to_date(F.col(date_col), date_format))


def read_series_table(spark: SparkSession, primary: str, fallback: str, schema: T.StructType) -> DataFrame:
    """Read the processed table at ``primary``, or the raw one at ``fallback`` when the first is absent."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(primary)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return read_series_csv(spark, primary if fs.exists(p) else fallback, schema)
