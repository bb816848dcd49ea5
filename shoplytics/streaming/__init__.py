"""Incremental ingestion of deliveries with Structured Streaming."""
