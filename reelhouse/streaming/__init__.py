"""Structured Streaming jobs: response landing, catalog upkeep, title-file ingest."""
