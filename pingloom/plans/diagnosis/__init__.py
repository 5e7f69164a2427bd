"""Failure diagnosis: outage duration, fault localization and grouping probes by site."""
