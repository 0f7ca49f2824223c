"""Structured Streaming forms of ingest, daily pass rates and stream liveness."""
