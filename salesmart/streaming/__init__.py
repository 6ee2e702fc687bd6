"""Structured Streaming ingestion and running aggregates over the export."""
