"""Parsing of the raw text feed: indicator names, months and numbers as typed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.expressions import finite_or_null

# A decimal or scientific literal: optional sign, digits, optional point and digits, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Months as typed: YYYY-MM or YYYY-MM-DD.
MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """``c`` without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalised_indicator(c: Column | str) -> Column:
    """Indicator name trimmed and lower-cased (validity is checked against the catalog)."""
    return F.lower(strip(c))


def parse_month(c: Column | str) -> Column:
    """First day of the month of a ``YYYY-MM`` or real ``YYYY-MM-DD`` text; NULL otherwise."""
    p = strip(c)
    y = F.substring(p, 1, 4).try_cast("int")
    m = F.substring(p, 6, 2).try_cast("int")
    d = F.substring(p, 9, 2).try_cast("int")
    shape_month, shape_date = p.rlike(MONTH_PATTERN), p.rlike(DATE_PATTERN)
    month_ok = (y >= 1) & m.between(1, 12)
    # Arguments are clamped so make_date never sees an impossible date; the
    # conditions below decide whether the text was a real month or date.
    first = F.make_date(F.greatest(y, F.lit(1)), F.least(F.greatest(m, F.lit(1)), F.lit(12)), F.lit(1))
    day_ok = d.between(F.lit(1), F.dayofmonth(F.last_day(first)))
    return F.when(shape_month & month_ok, first).when(shape_date & month_ok & day_ok, first)


def parse_number(c: Column | str) -> Column:
    """The value as a double if its trimmed text is a decimal or scientific literal and finite; else NULL."""
    v = strip(c)
    return F.when(v.rlike(NUMBER_PATTERN), finite_or_null(v.try_cast("double")))
