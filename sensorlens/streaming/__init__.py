"""Structured Streaming jobs that keep rollups and tables current."""
