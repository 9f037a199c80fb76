"""Table readers, CSV readers, ingest and the shared scratch folder."""
