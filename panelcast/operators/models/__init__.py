"""Model operators: per-series seasonal ARIMA and unit-root tests, and MLlib tree ensembles."""
