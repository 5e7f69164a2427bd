"""Probe geolocation and analysis of packet loss and latency by location."""
