"""Structured Streaming jobs that incrementally update features and their statistics."""
