"""Column expressions. All except the DNS message parser use only built-in Spark functions."""
