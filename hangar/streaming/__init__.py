"""Structured Streaming jobs: deduplication, reject logging, running counts and the daily fact."""
