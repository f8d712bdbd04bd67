"""Structured Streaming jobs: ingestion and event-time reports."""
