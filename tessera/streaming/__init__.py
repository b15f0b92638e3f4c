"""Structured Streaming jobs: incremental tile ingest and log monitoring."""
