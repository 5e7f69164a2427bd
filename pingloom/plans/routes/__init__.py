"""Traceroutes and the router graph derived from them."""
