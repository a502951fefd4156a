"""Panel jobs: ingest, validation, overview, gap filling, splits and calendars."""
