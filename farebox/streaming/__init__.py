"""Incremental ingestion and running totals with Structured Streaming."""
