"""Structured Streaming jobs: incremental ingest, scoring and running metrics."""
