"""Incremental versions of the ingest and metrics jobs on Structured Streaming."""
