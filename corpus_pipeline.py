"""From raw documents to token ids: five filters and transformations in a row.

Each stage takes the documents that the one before it kept, and works on all of
them.  All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bpe import encode, read_vocabulary
from panelcast.llm.decontamination import find_leaks
from panelcast.llm.importance import select_documents
from panelcast.llm.simhash import near_duplicates
from panelcast.llm.suffixes import repeated_bytes
from panelcast.session import output_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality draw rejects."""
    return select_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows with a stored number of their own in ``_row``, since ids may be missing or repeated."""
    path = output_folder(spark, "numbered-rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id, or any if none has an id."""
    rows = _numbered(spark, docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every 200-byte passage that occurs more than once out of the texts.

    A character that a cut leaves incomplete goes as well.  A document may end up
    empty; it stays, so that the stage changes texts alone.
    """
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    left = repeated_bytes(rows.withColumn("row", F.col("row").dropFields("text")), keep=("row",), as_text=True)
    found = left.select("row.*", F.col("kept").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that hold a benchmark item, whatever their ids; rows without text stay."""
    rows = _numbered(spark, docs)
    leaks = find_leaks(rows.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the texts by their token ids."""
    return encode(docs, read_vocabulary(), keep=[c for c in docs.columns if c != "text"])


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = output_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
