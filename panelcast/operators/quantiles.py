"""Exact quantiles of very large groups without gathering a group in one task.

``percentile`` keeps every value of a group in one aggregation buffer, which
is fine for a series (bounded by its months) but not for a group that may hold
a large share of all rows.  This operator works the same way for groups of any
size:

1. a ``percentile_approx`` sketch per group gives, for every wanted quantile, a
   narrow band of values around it;
2. values are counted per band: each distinct value inside it, and all below
   and all above it as one entry each;
3. a running total over a band's entries finds the wanted ranks.  Its sort can
   spill, so memory does not depend on the size of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = 100000,
    margin: float = 5e-4,
    nearest_rank: bool = False,
) -> DataFrame:
    """One row per group with the exact quantiles ``probs`` of ``value`` (NULLs skipped).

    Quantile ``q`` interpolates linearly between the order statistics at
    zero-based ranks ``floor(q·(n−1))`` and ``ceil(q·(n−1))``; with
    ``nearest_rank`` it is the order statistic at the nearest rank, always one
    of the values and within half a rank of ``q·(n−1)``.

    The band of quantile ``q`` runs between the sketch values at ``q ∓ margin``,
    and ``margin`` must exceed the sketch's rank error ``1/accuracy``.  The ranks
    then lie inside the band or, by rounding in small groups, one beside it: the
    entries for the values outside carry the nearest of them.
    """
    keys = list(keys)
    names = list(names or [f"q{int(round(p * 1000))}" for p in probs])
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    sketch = vals.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", [max(0.0, p - margin) for p in probs], accuracy).alias("_lo"),
        F.percentile_approx("_v", [min(1.0, p + margin) for p in probs], accuracy).alias("_hi"),
    )
    v, low, high = F.col("_v"), F.col("_band.low"), F.col("_band.high")
    bands = F.arrays_zip(F.col("_lo").alias("low"), F.col("_hi").alias("high"))
    entries = (
        vals.join(sketch, keys)
        .select(*keys, "_v", "_n", F.posexplode(bands).alias("_q", "_band"))
        .withColumn("_at", F.when(v < low, F.lit(float("-inf"))).when(v > high, F.lit(float("inf"))).otherwise(v))
        .groupBy(*keys, "_q", "_at")
        .agg(F.first("_n").alias("_n"), F.count("*").alias("_m"), F.when(F.first(v < low), F.max("_v")).otherwise(F.min("_v")).alias("_v"))
    )
    running = Window.partitionBy(*keys, "_q").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = entries.withColumn("_end", F.sum("_m").over(running))
    position = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_q") + 1) * (F.col("_n") - 1)

    def holds(rank):
        return (F.col("_end") - F.col("_m") <= rank) & (rank < F.col("_end"))

    ranks = [F.round(position)] * 2 if nearest_rank else [F.floor(position), F.ceil(position)]
    wanted = ranked.where(holds(ranks[0]) | holds(ranks[1])).select(
        *keys, "_q", (position - ranks[0]).alias("_part"), *[F.when(holds(r), v).alias(c) for r, c in zip(ranks, ("_first", "_second"))]
    )
    out = []
    for i, name in enumerate(names):
        first, second, part = (F.max(F.when(F.col("_q") == i, F.col(c))) for c in ("_first", "_second", "_part"))
        out.append((first if nearest_rank else first + part * (second - first)).alias(name))
    return wanted.groupBy(*keys).agg(*out)
