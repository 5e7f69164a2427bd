"""Measurement timing analysis: gaps, time distribution and schedule completeness."""
