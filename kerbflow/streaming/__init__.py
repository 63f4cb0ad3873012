"""Structured Streaming jobs: topic ingestion, real-time enrichment, windowing, sessionization and alerts."""
