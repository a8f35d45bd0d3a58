"""Book order ingestion, and spend and revenue reports."""
