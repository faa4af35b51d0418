"""Structured Streaming jobs: exactly-once ingestion of landing dump files and a running
missing-value profile of arriving keyword rows."""
