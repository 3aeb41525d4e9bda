"""Structured Streaming jobs: incremental ingest, live aggregates, request scoring."""
