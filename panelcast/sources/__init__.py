"""Readers and writers: explicit-schema table scans, CSV exports and table sinks."""

from panelcast.sources.tables import (
    CATALOG_SCHEMA,
    FEED_SCHEMA,
    FORECAST_SCHEMA,
    MONTHS_SCHEMA,
    read_catalog,
    read_feed_cells,
    read_forecasts,
    read_indicator_months,
    read_table,
)

__all__ = [
    "CATALOG_SCHEMA",
    "FEED_SCHEMA",
    "FORECAST_SCHEMA",
    "MONTHS_SCHEMA",
    "read_catalog",
    "read_feed_cells",
    "read_forecasts",
    "read_indicator_months",
    "read_table",
]
