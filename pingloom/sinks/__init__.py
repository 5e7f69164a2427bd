"""Output sinks: Parquet datasets, text exports, named files and tables that are updated in place."""
