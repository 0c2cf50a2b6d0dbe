"""Structured Streaming queries that resume after a restart without data loss or duplicates."""
