"""Model jobs: seasonal ARIMA, unit-root tests, tree ensembles, recursive and blended forecasts."""
