"""Descriptive statistics of panel columns, per key.

Wide panels are unpivoted to ``keys, indicator, value`` and summarised with
one grouped aggregate.  Exact quartiles use ``percentile`` (linear
interpolation between order statistics); the approximate variants use
``percentile_approx`` sketches, which merge across partitions and suit very
large groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def to_long(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "indicator", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into ``name, value`` rows; NULL values are kept.

    Written as a generator (``inline`` of one struct per column), which keeps
    the input's partitioning: a long table built from series-partitioned rows
    can be grouped by series and column without another shuffle.
    """
    structs = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols]
    return df.select(*keys, F.inline(F.array(*structs)))


def describe(
    long: DataFrame, keys: Sequence[str], value: str = "value", exact: bool = True, accuracy: int = 10000
) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum per key."""
    v = F.col(value)
    q = F.percentile(v, list(QUARTILES)) if exact else F.percentile_approx(v, list(QUARTILES), accuracy)
    agg = long.groupBy(*keys).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    )
    return agg.select(
        *keys, "count", "mean", "std", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
    )


def bias_corrected_skewness(v: Column) -> Column:
    """Sample skewness ``g·√(n(n−1))/(n−2)``: NULL below three values, 0 on a constant."""
    n = F.count(v)
    # Constancy is tested exactly: merged partial moments of a constant can be a few ulps off zero.
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.min(v) == F.max(v), F.lit(0.0))
        .otherwise(F.try_divide(F.skewness(v) * F.sqrt(n * (n - F.lit(1))), n - F.lit(2)))
    )


def summary_moments(long: DataFrame, keys: Sequence[str], value: str = "value", digits: int = 2) -> DataFrame:
    """Mean, deviation, range and bias-corrected skewness, rounded half to even for display.

    The mean is taken in decimal arithmetic so that a mean lying exactly on a
    rounding half is rounded as such, not as the nearest binary double; groups
    with values too large for that take the double mean.
    """
    v = F.col(value)
    exact = v.try_cast("decimal(30,8)")
    agg = long.groupBy(*keys).agg(
        F.when(F.count(exact) == F.count(v), F.avg(exact)).alias("exact_mean"),
        F.avg(v).alias("double_mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        bias_corrected_skewness(v).alias("skewness"),
    )
    mean = F.coalesce(F.bround("exact_mean", digits).cast("double"), F.bround("double_mean", digits))
    return agg.select(
        *keys, mean.alias("mean"), *[F.bround(c, digits).cast("double").alias(c) for c in ("std", "min", "max", "skewness")]
    )


def profile(long: DataFrame, keys: Sequence[str], period: str, value: str = "value") -> DataFrame:
    """Count, mean and sample deviation of ``value`` per key and calendar ``period``."""
    v = F.col(value)
    return long.groupBy(*keys, period).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std")
    )


def profile_columns(df: DataFrame, keys: Sequence[str], period: str, cols: Sequence[str], name: str = "indicator") -> DataFrame:
    """:func:`profile` of each of ``cols``, named in ``name``.

    Columns are unpivoted after they are summed up, so a task holds one group for each key
    and period, not one for each column too.
    """
    found = [F.struct(F.lit(c).alias(name), F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std")) for c in cols]
    return df.groupBy(*keys, period).agg(F.array(*found).alias("_found")).select(*keys, period, F.inline("_found"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both sides exist; NULL for fewer than two or a constant side.

    Built from ``regr_*`` aggregates, which skip incomplete pairs and, unlike
    ``corr`` under ANSI mode, do not fail on a constant.  Constancy is tested
    exactly (minimum equals maximum): merged partial variances of a constant
    can come out a few ulps above zero and would yield a spurious coefficient.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    constant = (F.min(xs) == F.max(xs)) | (F.min(ys) == F.max(ys))
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    r = F.try_divide(sxy, F.nullif(F.sqrt(sxx * syy), F.lit(0.0)))
    # greatest/least skip NULL, so clamp only a defined coefficient.
    return F.when(~constant & r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def _pair_correlations(pdf, keys: list[str], cols: list[str]):
    """Pairwise-complete Pearson correlations of ``cols`` within one group (pandas in, pandas out)."""
    import numpy as np
    import pandas as pd

    x = pdf[cols].to_numpy(dtype="float64", na_value=np.nan)
    present = ~np.isnan(x)
    out_a, out_b, out_n, out_r = [], [], [], []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            both = present[:, i] & present[:, j]
            n = int(both.sum())
            r = None
            if n >= 2:
                a, b = x[both, i], x[both, j]
                if a.min() < a.max() and b.min() < b.max():
                    da, db = a - a.mean(), b - b.mean()
                    r = float(np.clip((da @ db) / np.sqrt((da @ da) * (db @ db)), -1.0, 1.0))
            out_a.append(cols[i])
            out_b.append(cols[j])
            out_n.append(n)
            out_r.append(r)
    out = pd.DataFrame({"indicator_a": out_a, "indicator_b": out_b, "n": out_n, "corr": out_r})
    for k in keys:
        out.insert(keys.index(k), k, pdf[k].iloc[0])
    return out


def pairwise_correlation(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Correlation of every unordered pair of ``cols`` per key, ``indicator_a < indicator_b``.

    Each pair uses the rows where both values exist; a pair with fewer than
    two such rows or a constant side gets NULL.  Spark shuffles the rows of
    each key together and one grouped pandas function per key computes all
    pairs with NumPy.  A key here is a series, whose length is bounded by the
    month span, so a group always fits one task.
    """
    from pyspark.sql import types as T

    keys, cols = list(keys), sorted(cols)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("indicator_a", T.StringType()),
            T.StructField("indicator_b", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("corr", T.DoubleType()),
        ]
    )
    from panelcast.operators.parallel import spread_by_key

    return spread_by_key(df.select(*keys, *cols), keys).groupBy(*keys).applyInPandas(
        lambda pdf: _pair_correlations(pdf, keys, cols), schema
    )


def lagged_correlation(
    df: DataFrame, value: str, max_lag: int = 12, keys: Sequence[str] = ("series_id",), order: str = "date"
) -> DataFrame:
    """Pearson correlation of ``value`` with itself ``k`` rows earlier, ``k = 1..max_lag``.

    Each side is centred on its own mean over the usable pairs.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    lagged = df.select(*keys, F.col(value).alias("_x"), *[F.lag(F.col(value), k).over(w).alias(f"_x{k}") for k in range(1, max_lag + 1)])
    structs = [
        F.struct(F.lit(k).alias("lag"), F.col("_x").alias("x"), F.col(f"_x{k}").alias("xk"))
        for k in range(1, max_lag + 1)
    ]
    expanded = lagged.select(*keys, F.inline(F.array(*structs)))
    return expanded.groupBy(*keys, "lag").agg(
        F.regr_count(F.col("x"), F.col("xk")).alias("n"), pearson(F.col("xk"), F.col("x")).alias("acf")
    )


def box_statistics(long: DataFrame, keys: Sequence[str], value: str = "value", whisker: float = 1.5) -> DataFrame:
    """Quartiles, IQR, whiskers and the number of values beyond ``whisker``·IQR per key.

    Quartiles come from a window over the key, so fences are attached to
    every value without a join; the final aggregate reuses that partitioning.
    """
    v = F.col(value)
    vals = long.where(v.isNotNull())
    w = Window.partitionBy(*keys)
    q = vals.withColumn("_q", F.percentile(v, list(QUARTILES)).over(w))
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    lo_f = q1 - F.lit(whisker) * (q3 - q1)
    hi_f = q3 + F.lit(whisker) * (q3 - q1)
    q = q.withColumns({"_q1": q1, "_med": med, "_q3": q3, "_lo": lo_f, "_hi": hi_f})
    return q.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.first("_q1").alias("q1"),
        F.first("_med").alias("median"),
        F.first("_q3").alias("q3"),
        (F.first("_q3") - F.first("_q1")).alias("iqr"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_lo"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_hi"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"),
    )


def equal_width_histogram(
    df: DataFrame, value: str, bins: int = 30, keys: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Counts in ``bins`` equal-width bins from each key's minimum to its maximum.

    A value falls in bin ``b`` when ``lo + (b−1)·w <= y < lo + b·w``; the last
    bin also takes the maximum.  A constant key puts everything in bin 1.
    Every key gets all bins, empty ones with a count of 0: each key's first
    value also emits a zero row for every bin, and one aggregate adds them up.
    """
    y = F.col(value)
    vals = df.where(y.isNotNull())
    w = Window.partitionBy(*keys)
    vals = vals.withColumns(
        {
            "_lo": F.min(y).over(w),
            "_hi": F.max(y).over(w),
            "_first": F.row_number().over(Window.partitionBy(*keys).orderBy(y)) == 1,
        }
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    vals = vals.withColumn("_w", width)
    lo, wd = F.col("_lo"), F.col("_w")
    b0 = F.when(wd == 0, F.lit(1)).otherwise((F.floor(F.try_divide(y - lo, wd)) + F.lit(1)).cast("int"))
    b1 = (
        F.when((wd > 0) & (y < lo + (b0 - F.lit(1)) * wd), b0 - F.lit(1))
        .when((wd > 0) & (y >= lo + b0 * wd), b0 + F.lit(1))
        .otherwise(b0)
    )
    b = F.least(F.greatest(b1, F.lit(1)), F.lit(bins))
    vals = vals.withColumn("_bin", b)
    zero_rows = F.transform(F.sequence(F.lit(1), F.lit(bins)), lambda k: F.struct(k.alias("bin"), F.lit(0).alias("c")))
    own = F.array(F.struct(F.col("_bin").alias("bin"), F.lit(1).alias("c")))
    emitted = vals.select(
        *keys, "_lo", "_w",
        F.inline(F.when(F.col("_first"), F.concat(own, zero_rows)).otherwise(own)),
    )
    agg = emitted.groupBy(*keys, "bin").agg(
        F.sum("c").cast("bigint").alias("count"), F.first("_lo").alias("_lo"), F.first("_w").alias("_w")
    )
    return agg.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - F.lit(1)) * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
        "count",
    )
