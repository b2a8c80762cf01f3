"""Jobs that ingest landed files and extracted records into the raw tables."""
