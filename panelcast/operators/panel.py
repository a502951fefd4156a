"""From delivered releases to the clean monthly panel.

A series and month can be delivered several times: exact copies of a release
and later revisions.  The panel keeps, per key and month, the release with the
latest ``released_at`` (ties: highest ``record_id``) and nulls out non-finite
values.

The choice is one grouped aggregate, ``max_by(row, (released_at, record_id))``.
Spark runs it as a partial aggregate before the shuffle, so copies and
superseded releases collapse on the map side, and a key with a very large
group of copies never lands whole on one task.  Callers pass only the value
columns they need so the Parquet scan reads nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.catalog import INDICATORS
from panelcast.functions.expressions import finite_or_null


def latest_release_panel(
    raw: DataFrame,
    value_cols: Sequence[str] = INDICATORS,
    keys: Sequence[str] = ("series_id",),
    date_col: str = "date",
    carry_cols: Sequence[str] = ("economy_code", "released_at", "record_id"),
    order_cols: Sequence[str] = ("released_at", "record_id"),
    count_releases: bool = False,
    clean_values: bool = True,
) -> DataFrame:
    """One row per ``keys`` and ``date_col``: the latest release, values cleaned.

    ``carry_cols`` and ``value_cols`` come from the chosen release; values of
    other releases never fill its nulls.  With ``count_releases`` the result
    has ``n_releases``, the number of distinct ``record_id`` of the key.
    With ``clean_values`` NaN and infinities become NULL.
    """
    keys = list(keys)
    carry = [c for c in carry_cols if c not in keys and c != date_col]
    values = [c for c in value_cols if c not in carry]
    payload = F.struct(*[F.col(c) for c in carry + values])
    order = F.struct(*[F.col(c) for c in order_cols])
    aggs = [F.max_by(payload, order).alias("_chosen")]
    if count_releases:
        # Copies share their record_id, so the set holds one id per distinct
        # release however many copies a key has; it stays in the same aggregate.
        aggs.append(F.size(F.collect_set("record_id")).cast("int").alias("n_releases"))
    out = raw.groupBy(*keys, date_col).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(date_col)]
    cols += [F.col(f"_chosen.{c}").alias(c) for c in carry]
    if count_releases:
        cols.append(F.col("n_releases"))
    for c in values:
        v = F.col(f"_chosen.{c}")
        cols.append((finite_or_null(v) if clean_values else v).alias(c))
    return out.select(*cols)
