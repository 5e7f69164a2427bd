"""Ping packet loss and failure analysis."""
