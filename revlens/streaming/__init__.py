"""Structured Streaming jobs: continuous ingest, running volumes, sentiment scoring."""
