"""Structured Streaming jobs for bronze ingestion and incrementally maintained tables."""
