"""Quality classifier by importance resampling.

Two generative models over hashed byte n-grams, one of known good text and one of
the whole raw corpus, give each document the log of how much likelier the first
makes it.  Adding Gumbel noise to these weights and taking the largest keys draws
documents without replacement in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.components import saved
from panelcast.llm.samples import bounded_sample
from panelcast.llm.text import BYTE_CODES, SpanHasher, map_text, row_sums, slices, text_bytes

_GRAM = 4
_BUCKETS = 1 << 14


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every byte n-gram that lies inside one text, and the bounds of each text's n-grams."""
    data, offsets = text_bytes(texts)
    buckets = (SpanHasher(BYTE_CODES[data]).windows(_GRAM) >> np.uint64(50)).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(buckets)]
    inside = np.arange(len(buckets)) + _GRAM <= ends
    return buckets[inside], np.concatenate([[0], np.cumsum(np.maximum(0, np.diff(offsets) - _GRAM + 1))])


def log_ratios(documents: DataFrame, good: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Per bucket, the log of its share in the good documents over its share in all documents.

    ``good`` holds the doc_ids of a bounded sample and is broadcast.  Every task
    adds up its own counts first, so one small table per task is shuffled.
    """
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("bucket", "raw", "target")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, _BUCKETS), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                buckets, bounds = _grams(part.column("text"))
                raw += np.bincount(buckets, minlength=_BUCKETS)
                chosen = np.repeat(part.column("good").to_numpy(zero_copy_only=False), np.diff(bounds))
                target += np.bincount(buckets[chosen], minlength=_BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.arange(_BUCKETS), raw, target)], names=schema.names)

    marked = documents.select("doc_id", "text").join(F.broadcast(good.select("doc_id").distinct().withColumn("good", F.lit(True))), "doc_id", "left")
    counts = marked.select("text", F.coalesce("good", F.lit(False)).alias("good")).mapInArrow(count, schema)
    sums = counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
    raw, target = np.zeros((2, _BUCKETS))
    for b, r, t in sums:
        raw[b], target[b] = r + smoothing, t + smoothing
    if not sums:
        return raw
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def with_weight(df: DataFrame, ratios: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``log_weight``, how much likelier the good model makes the text than the raw one; 0 for an empty text."""

    def compute(texts: pa.Array) -> list:
        buckets, bounds = _grams(texts)
        return [row_sums(ratios[buckets], bounds)]

    return map_text(df, text, [T.StructField("log_weight", T.DoubleType())], compute, keep)


def smallest_kept_key(keys: DataFrame, key: str, k: int) -> float:
    """The k-th largest value of a column, found by counting in ever finer bins; plus infinity if k is 0.

    Each pass sends one count per bin to the driver and narrows the range to the
    bin that holds the k-th value, so memory does not depend on the rows.
    """
    low, high = keys.agg(F.min(key), F.max(key)).first()
    if k <= 0 or low is None:
        return float("inf")
    bins = 4096
    while True:
        width = (high - low) / bins
        if low + width <= low:
            return low
        number = F.least(F.floor((F.col(key) - low) / width), F.lit(bins - 1)).alias("bin")
        inside = keys.where(F.col(key).between(low, high)).groupBy(number)
        found = inside.agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).orderBy(F.desc("bin")).collect()
        for row in found:
            if row["n"] >= k:
                break
            k -= row["n"]
        low, high = row["low"], row["high"]
        if low == high or k == row["n"]:
            return low


#: Nats of importance per unit of a text's mean log ratio: how closely the draw follows the weights.
SHARPNESS = 100.0


def _mean_ratio(size: Column) -> Column:
    return F.coalesce(F.try_divide(F.col("log_weight"), size), F.lit(0.0))


def with_key(df: DataFrame, ratios: np.ndarray, text: str = "text", keep: list[str] | None = None, id_column: str = "doc_id") -> DataFrame:
    """Add ``log_weight``, its mean per byte ``mean_weight``, and the Gumbel-perturbed ``draw_key``.

    The noise is a function of the id, so a rerun draws the same rows.
    """
    passed = df.columns if keep is None else keep
    sized = df.withColumn("__bytes", F.octet_length(F.coalesce(df[text], F.lit(""))))
    weighed = with_weight(sized, ratios, text, [*passed, "__bytes"])
    uniform = (F.pmod(F.xxhash64(F.col(id_column), F.lit("draw")), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    mean = _mean_ratio(F.col("__bytes"))
    return weighed.withColumn("mean_weight", mean).withColumn("draw_key", mean * SHARPNESS - F.log(-F.log(uniform))).drop("__bytes")


def _cut(mean: np.ndarray, good: np.ndarray, cost: float) -> float:
    """The mean weight that splits known good from known bad best, a lost good row counting ``cost`` times."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(mean)
    levels, is_good = mean[order], good[order]
    gain = np.cumsum(~is_good) / (~good).sum() - cost * np.cumsum(is_good) / good.sum()
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return -np.inf
    return float(levels[best] + levels[min(best + 1, len(levels) - 1)]) / 2


def fit_selection(documents: DataFrame, labels: DataFrame, sample_rows: int = 10_000, cost: float = 50.0) -> tuple[np.ndarray, float, DataFrame]:
    """The bucket ratios, the smallest draw key that is kept, and every document's weights and key.

    At most about ``sample_rows`` labelled documents of each quality fit the good
    model and the cut; raw counts come from all documents.  As many documents are
    drawn as lie above the cut.
    """
    chosen = bounded_sample(labels.select("doc_id", "quality"), "doc_id", "quality", sample_rows)
    ratios = log_ratios(documents, chosen.where("quality = 1"))
    keys = saved(with_key(documents.select("doc_id", "text"), ratios, keep=["doc_id"]))
    known = keys.join(F.broadcast(chosen), "doc_id").select("mean_weight", "quality").toPandas()
    cut = _cut(known["mean_weight"].to_numpy(float), known["quality"].to_numpy() == 1, cost)
    wanted = keys.where(F.col("mean_weight") >= cut).count()
    return ratios, smallest_kept_key(keys, "draw_key", wanted), keys


def select_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the draw keeps, with all their columns.

    A document without text has mean weight 0 and is judged like any other.
    """
    ratios, least, _ = fit_selection(documents, labels)
    names = documents.columns
    inner = documents.select("doc_id", "text", F.struct(*names).alias("row"))
    return with_key(inner, ratios, keep=["doc_id", "row"]).where(F.col("draw_key") >= least).select("row.*")


def quality_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's importance weight, its draw key and whether the draw keeps it."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    _, least, keys = fit_selection(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keys.withColumn("kept", F.col("draw_key") >= least)
