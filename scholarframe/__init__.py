"""Spark-native ingestion, cleaning, quality audits and statistics for scholarly publication
metadata and per-document keywords."""

__version__ = "0.1.0"
