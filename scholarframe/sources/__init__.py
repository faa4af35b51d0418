"""Readers and writers: plain-text dump files, archived dumps, typed Parquet tables and the
key-ordered layout for lookups."""
