"""Analysis of DNS lookup attempts, messages and server responses."""
