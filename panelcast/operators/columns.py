"""Column and row selection, alignment and stacking of panel tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def select_features(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    groups: Mapping[str, Sequence[str]] | None = None,
    group_names: Iterable[str] = (),
    pattern: str | None = None,
    numeric_only: bool = False,
    exclude: Iterable[str] = (),
    keys: Sequence[str] = ("series_id", "date"),
    skip_missing: bool = True,
) -> DataFrame:
    """Keys plus the feature columns chosen by list, named group, name pattern and/or numeric type.

    Choices are unioned in the order given; ``exclude`` (for example the
    target) is removed last.  Absent columns are skipped, or raise when
    ``skip_missing`` is false.  The choice is made from the schema only, so
    the scan reads just these columns.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    wanted: list[str] = list(columns or [])
    for g in group_names:
        wanted += list((groups or {})[g])
    if pattern is not None:
        rx = re.compile(pattern)
        wanted += [c for c in df.columns if rx.search(c)]
    if numeric_only:
        base = wanted or [c for c in df.columns if c not in keys]
        wanted = [c for c in base if isinstance(present.get(c), NUMERIC)]
    missing = [c for c in wanted if c not in present]
    if missing and not skip_missing:
        raise ValueError(f"columns not in the table: {', '.join(missing)}")
    drop = set(exclude) | set(keys)
    chosen = [c for c in dict.fromkeys(wanted) if c in present and c not in drop]
    return df.select(*[k for k in keys if k in present], *chosen)


def filter_date_range(df: DataFrame, start: str | None = None, end: str | None = None, date_col: str = "date") -> DataFrame:
    """Rows with ``start <= date <= end`` (either bound optional).

    Apply it after window features: the windows need the earlier rows.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(end).cast("date"))
    return df.where(cond)


def drop_incomplete_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows whose ``columns`` are all non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def align_feature_sets(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("series_id", "date")) -> DataFrame:
    """Two feature sets side by side on the keys; rows present on one side only keep NULLs for the other.

    Columns present on both sides keep the left value and, where it is NULL, the right one.
    """
    shared = [c for c in left.columns if c in right.columns and c not in keys]
    r = right.select(*keys, *[F.col(c).alias(c if c not in shared else f"_r_{c}") for c in right.columns if c not in keys])
    out = left.join(r, list(keys), "full")
    for c in shared:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_r_{c}"))).drop(f"_r_{c}")
    return out


def stack_model_results(frames: Mapping[str, DataFrame], label: str = "model") -> DataFrame:
    """Per-model tables stacked into one long table with a ``label`` column (columns matched by name)."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(label, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no tables to stack")
    return out.select(label, *[c for c in out.columns if c != label])
