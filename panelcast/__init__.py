"""panelcast: indicator-panel analytics and forecasting on Spark.

The library works on a *panel* of monthly series keyed by ``series_id`` and
``date``.  Every job is a chain of DataFrame operators, so Spark plans,
partitions and shuffles the work; Python runs on executors only for the
per-series model fits (seasonal ARIMA and the Dickey-Fuller test).
"""

__version__ = "0.1.0"
