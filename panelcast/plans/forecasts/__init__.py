"""Forecast evaluation, blending, clamping and interval jobs over exported member forecasts."""
