"""Bounded samples of labelled rows for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 20


def bucket(key: Column, seed: str) -> Column:
    """A row's fixed place in 0 .. 2**20-1, independent of partitioning."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit(seed)), F.lit(_BUCKETS))


def bounded_sample(df: DataFrame, key: str, label: str, rows: int, seed: str = "sample") -> DataFrame:
    """About ``rows`` rows of each label value, or all of them where there are fewer.

    Rows are chosen by a hash of ``key``, so a rerun chooses the same ones.  The
    number of distinct labels must be small: one count per label reaches the
    driver.  Rows without a label are left out.
    """
    known = df.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    share = F.lit(0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(_BUCKETS, -(-_BUCKETS * rows // n)))).otherwise(share)
    return known.where(bucket(F.col(key), seed) < share)
