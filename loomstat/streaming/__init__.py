"""Incremental ingestion with Structured Streaming: result files and scoring requests."""
