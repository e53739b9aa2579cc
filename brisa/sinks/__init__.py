"""Sinks: the Parquet warehouse with staging, upsert and clustered rewrites."""
