"""Structured Streaming jobs that update tables incrementally as exports arrive."""
