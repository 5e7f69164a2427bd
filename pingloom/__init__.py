"""Spark jobs for ping, DNS and traceroute results and for home-line loss reports."""

__version__ = "0.1.0"
