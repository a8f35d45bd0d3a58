"""Jobs that audit, ingest, export and aggregate ride and fare files."""
