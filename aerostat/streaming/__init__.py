"""Structured Streaming jobs over the landing folder: ingest, scoring, latest state."""
