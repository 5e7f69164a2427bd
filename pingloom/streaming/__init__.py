"""Structured Streaming jobs that incrementally update tables as results arrive."""
