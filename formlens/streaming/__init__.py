"""Structured Streaming jobs for incremental ingestion, prediction, model updates and monitoring."""
