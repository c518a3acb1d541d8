"""Structured Streaming ingestion of vendor quote files and of quote rows."""
