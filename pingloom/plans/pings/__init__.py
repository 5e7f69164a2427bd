"""Flattened ping tables and round-trip time statistics."""
