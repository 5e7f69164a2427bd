"""Home broadband reliability metrics from a panel of units that report UDP packet loss hourly."""
