"""Window features over a panel keyed by series and ordered by date.

Every window here shares one partitioning (the series keys) and one order
(the date), so Spark plans a chain of these features as a single exchange and
a single sort.  Offsets count rows by date within a series, not months.
Columns are added in a few ``select`` layers, never in a per-column loop.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions.expressions import calendar_columns, pct_change

KEYS = ("series_id",)


def ordered_window(keys: Sequence[str] = KEYS, order: str = "date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def running_window(keys: Sequence[str] = KEYS, order: str = "date", end: int = 0) -> WindowSpec:
    """Rows from the first of the series up to ``end`` rows from the current one."""
    return ordered_window(keys, order).rowsBetween(Window.unboundedPreceding, end)


def whole_window(keys: Sequence[str] = KEYS, order: str = "date") -> WindowSpec:
    """All rows of the series, in date order (computed once per partition)."""
    return ordered_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def trailing_window(width: int, keys: Sequence[str] = KEYS, order: str = "date") -> WindowSpec:
    """The current row and the ``width − 1`` rows before it."""
    return ordered_window(keys, order).rowsBetween(1 - width, 0)


def forward_filled(c: str, keys: Sequence[str] = KEYS, order: str = "date", back: int = 0) -> Column:
    """The forward-filled value of ``c`` as of ``back`` rows before the current row."""
    return F.last(F.col(c), ignorenulls=True).over(running_window(keys, order, -back))


def fill_forward_backward_expr(c: str, keys: Sequence[str] = KEYS, order: str = "date") -> Column:
    """``c`` if present, else the nearest earlier value, else the nearest later one.

    After a forward fill only leading gaps remain, and the first non-null
    value of the series fills them, so one running and one whole-series frame
    suffice (no frame running to the end of the series per row).
    """
    return F.coalesce(
        F.last(F.col(c), ignorenulls=True).over(running_window(keys, order)),
        F.first(F.col(c), ignorenulls=True).over(whole_window(keys, order)),
    )


def fill_forward_backward(
    df: DataFrame, cols: Iterable[str], keys: Sequence[str] = KEYS, order: str = "date", backward: bool = True
) -> DataFrame:
    """Fill gaps of ``cols`` within each series: forward first, then leading gaps backward.

    With ``backward=False`` only the forward fill is applied, so no row takes
    a value from a later month (leading gaps stay NULL); evaluation code that
    must not see the future uses this form.
    """
    cols = list(cols)
    if not backward:
        return df.withColumns({c: forward_filled(c, keys, order) for c in cols})
    return df.withColumns({c: fill_forward_backward_expr(c, keys, order) for c in cols})


def change_expr(level: str, periods: int, keys: Sequence[str] = KEYS, order: str = "date") -> Column:
    """Percent change of the forward-filled ``level`` over ``periods`` rows.

    ``100·(f/f_k − 1)`` with ``f`` the forward-filled level and ``f_k`` its
    value ``periods`` rows back; NULL when either is NULL or the base is 0.
    A gap is padded first, so a missing month gives a change of 0.
    """
    return pct_change(forward_filled(level, keys, order), forward_filled(level, keys, order, periods))


def change_columns(
    levels: Iterable[str],
    keys: Sequence[str] = KEYS,
    order: str = "date",
    mom: bool = True,
    yoy: bool = False,
) -> dict[str, Column]:
    """``<x>_mom`` (one row back) and/or ``<x>_yoy`` (twelve rows back) for each level."""
    out: dict[str, Column] = {}
    for x in levels:
        if mom:
            out[f"{x}_mom"] = change_expr(x, 1, keys, order)
        if yoy:
            out[f"{x}_yoy"] = change_expr(x, 12, keys, order)
    return out


def with_changes(
    df: DataFrame,
    levels: Iterable[str],
    keys: Sequence[str] = KEYS,
    order: str = "date",
    mom: bool = True,
    yoy: bool = False,
) -> DataFrame:
    """Append month-on-month and/or year-on-year changes of ``levels``."""
    return df.withColumns(change_columns(levels, keys, order, mom, yoy))


def lag_columns(
    cols: Iterable[str], lags: Iterable[int], keys: Sequence[str] = KEYS, order: str = "date", fmt: str = "{c}_lag_{k}"
) -> dict[str, Column]:
    """``x[t−k]`` for each column and lag; NULL when there is no such row."""
    w = ordered_window(keys, order)
    return {fmt.format(c=c, k=k): F.lag(F.col(c), k).over(w) for c in cols for k in lags}


def rolling_mean_expr(c: str, width: int, keys: Sequence[str] = KEYS, order: str = "date") -> Column:
    """Trailing mean over ``width`` rows, NULL unless all ``width`` values exist."""
    w = trailing_window(width, keys, order)
    return F.when(F.count(F.col(c)).over(w) == width, F.avg(F.col(c)).over(w))


def rolling_std_expr(c: str, width: int, keys: Sequence[str] = KEYS, order: str = "date") -> Column:
    """Trailing sample deviation over ``width`` rows, NULL unless all values exist."""
    w = trailing_window(width, keys, order)
    return F.when(F.count(F.col(c)).over(w) == width, F.stddev_samp(F.col(c)).over(w))


def rolling_columns(
    cols: Iterable[str], widths: Iterable[int], keys: Sequence[str] = KEYS, order: str = "date",
    mean_fmt: str = "{c}_ma{w}", std_fmt: str = "{c}_vol{w}",
) -> dict[str, Column]:
    """Trailing mean and sample deviation of each column for each width."""
    out: dict[str, Column] = {}
    for c in cols:
        for w in widths:
            out[mean_fmt.format(c=c, w=w)] = rolling_mean_expr(c, w, keys, order)
            out[std_fmt.format(c=c, w=w)] = rolling_std_expr(c, w, keys, order)
    return out


def technical_columns(cols: Iterable[str], keys: Sequence[str] = KEYS, order: str = "date") -> dict[str, Column]:
    """First difference, rate of change (a fraction) and second difference of each column."""
    w = ordered_window(keys, order)
    out: dict[str, Column] = {}
    for c in cols:
        x, x1, x2 = F.col(c), F.lag(F.col(c), 1).over(w), F.lag(F.col(c), 2).over(w)
        out[f"{c}_momentum"] = x - x1
        out[f"{c}_roc"] = F.try_divide(x - x1, F.nullif(x1, F.lit(0.0)))
        out[f"{c}_acceleration"] = x - F.lit(2.0) * x1 + x2
    return out


INTERACTIONS: tuple[tuple[str, str, str], ...] = (
    ("food_non_food_interaction", "food_and_beverage_mom", "non_food_and_services_mom"),
    ("money_credit_interaction", "broad_money_m2_mom", "domestic_credit_mom"),
    ("price_policy_interaction", "overall_index_mom", "policy_rate"),
)


def interaction_columns(df: DataFrame, pairs: Iterable[tuple[str, str, str]] = INTERACTIONS) -> dict[str, Column]:
    """Products of named column pairs; a pair with an absent column is skipped."""
    names = set(df.columns)
    return {out: F.col(a) * F.col(b) for out, a, b in pairs if a in names and b in names}


def feature_table(
    panel: DataFrame,
    levels: Sequence[str],
    keys: Sequence[str] = KEYS,
    order: str = "date",
    lags: Sequence[int] = (1, 2, 3, 6, 12),
    widths: Sequence[int] = (3, 6),
    technical: Sequence[str] = ("overall_index_mom", "food_and_beverage_mom", "non_food_and_services_mom"),
    fill: bool = True,
) -> DataFrame:
    """The full feature recipe on a panel.

    Calendar terms; month-on-month and year-on-year changes of ``levels``;
    lags and rolling mean and volatility of every ``_mom`` column; the three
    interaction products; first difference, rate of change and acceleration
    of the headline changes; then, with ``fill``, every column filled forward
    and then backward within its series.  All windows share one partitioning
    and order, so the plan has one exchange and one sort.
    """
    base = panel.withColumns(calendar_columns(order, with_quarter_terms=True))
    changes = change_columns(levels, keys, order, mom=True, yoy=True)
    step1 = base.withColumns(changes)
    moms = [c for c in changes if c.endswith("_mom")]
    layer2 = {}
    layer2.update(lag_columns(moms, lags, keys, order))
    layer2.update(rolling_columns(moms, widths, keys, order))
    layer2.update(interaction_columns(step1))
    layer2.update(technical_columns([c for c in technical if c in moms], keys, order))
    step2 = step1.withColumns(layer2)
    if not fill:
        return step2
    fill_cols = [c for c in step2.columns if c not in set(keys) | {order}]
    num_cols = [c for c in fill_cols if dict(step2.dtypes)[c] in ("double", "int", "bigint")]
    return fill_forward_backward(step2, num_cols, keys, order)


def grouped_feature_table(
    df: DataFrame,
    target: str,
    price: Sequence[str],
    monetary: Sequence[str],
    keys: Sequence[str] = KEYS,
    order: str = "date",
    lags: Sequence[int] = (1, 2, 3, 6, 12),
    widths: Sequence[int] = (3, 6),
    fill: bool = True,
) -> DataFrame:
    """The feature recipe for input that already carries change columns.

    Calendar terms; lags of the price and monetary groups; rolling mean and
    volatility of the target and the price group; the interaction products;
    first difference, rate of change and acceleration of the price group;
    then every numeric column filled forward and backward within its series.
    With four price and four monetary columns this adds 81 columns.
    """
    base = df.withColumns(calendar_columns(order, with_quarter_terms=True))
    layer = {}
    layer.update(lag_columns(list(price) + list(monetary), lags, keys, order))
    layer.update(rolling_columns([target, *price], widths, keys, order))
    layer.update(interaction_columns(base))
    layer.update(technical_columns(price, keys, order))
    out = base.withColumns(layer)
    if not fill:
        return out
    types = dict(out.dtypes)
    num = [c for c in out.columns if c not in set(keys) | {order} and types[c] in ("double", "int", "bigint")]
    return fill_forward_backward(out, num, keys, order)
