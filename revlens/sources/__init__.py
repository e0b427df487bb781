"""Readers and writers: Parquet tables, JSON-lines landing files, storage listings."""
