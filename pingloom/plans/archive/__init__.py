"""Archive ingestion, catalog maintenance, and data quality checks for both."""
