"""Structured Streaming ingestion of landed claim files."""
