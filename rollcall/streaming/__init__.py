"""Structured Streaming jobs: the continuous monitor and streaming ingest."""
