"""Structured Streaming ingest of the raw value feed."""
