"""Structured Streaming jobs: topic ingest, live windows and rankings, reply crediting, late-message audit."""
