"""Feed jobs: parse the raw value feed, quarantine bad cells, count quality and merge corrections."""
