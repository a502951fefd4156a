"""Scalar column expressions shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """``c`` with NaN, +infinity and -infinity replaced by NULL."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(None).cast("double")).otherwise(c)


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """Percent change ``100·(current/previous − 1)``; NULL for a NULL side or a zero base."""
    current, previous = _col(current), _col(previous)
    return F.lit(100.0) * (F.try_divide(current, F.nullif(previous, F.lit(0.0))) - F.lit(1.0))


def sign(c: Column | str) -> Column:
    """Sign of ``c`` as -1, 0 or 1 (NULL stays NULL)."""
    return F.signum(_col(c))


def month_end_after(date: Column | str, months: Column | str | int) -> Column:
    """Last day of the month ``months`` months after the month of ``date``."""
    months = F.lit(months) if isinstance(months, int) else _col(months)
    return F.last_day(F.add_months(F.trunc(_col(date), "month"), months))


def calendar_columns(date: Column | str, with_quarter_terms: bool = True) -> dict[str, Column]:
    """Month, quarter and their sine and cosine terms of ``date``."""
    date = _col(date)
    month = F.month(date)
    quarter = F.quarter(date)
    two_pi = F.lit(2.0 * math.pi)
    out = {
        "month": month,
        "quarter": quarter,
        "month_sin": F.sin(two_pi * month / F.lit(12.0)),
        "month_cos": F.cos(two_pi * month / F.lit(12.0)),
    }
    if with_quarter_terms:
        out["quarter_sin"] = F.sin(two_pi * quarter / F.lit(4.0))
        out["quarter_cos"] = F.cos(two_pi * quarter / F.lit(4.0))
    return out
