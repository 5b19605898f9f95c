"""Structured Streaming jobs: ingest, incremental snapshots and live reports."""
