"""Structured Streaming jobs for lake ingestion and incremental table maintenance from change streams."""
