"""Structured Streaming jobs: landing, enrichment streams, live reports, warehouse load."""
