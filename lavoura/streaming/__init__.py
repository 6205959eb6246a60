"""Incremental ingestion and summaries with Structured Streaming."""
