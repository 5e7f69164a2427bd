"""Detect gaps in the archive and download the missing data."""
