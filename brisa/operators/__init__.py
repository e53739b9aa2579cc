"""DataFrame-to-DataFrame operators of the ingestion and reporting jobs."""
