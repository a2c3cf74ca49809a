"""Structured Streaming jobs: landing-zone file detection, incremental bronze ingest, text scoring."""
