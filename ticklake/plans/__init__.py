"""Jobs composed from operators: ingest to the trade table, model training and scoring."""
