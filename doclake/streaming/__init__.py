"""Structured Streaming jobs that incrementally update the lakehouse tables."""
