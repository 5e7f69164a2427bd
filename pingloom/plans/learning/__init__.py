"""Spark ML models for home broadband lines."""
