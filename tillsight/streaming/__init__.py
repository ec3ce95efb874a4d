"""Structured Streaming jobs that update tables incrementally as file drops arrive."""
