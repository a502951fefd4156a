"""Column expressions built from Spark's own functions (JVM-side, codegen-friendly)."""

from panelcast.functions.expressions import (
    calendar_columns,
    finite_or_null,
    month_end_after,
    pct_change,
    sign,
)

__all__ = ["calendar_columns", "finite_or_null", "month_end_after", "pct_change", "sign"]
