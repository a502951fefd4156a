"""Descriptive statistics, profiles, correlations and distributions of the panel."""
