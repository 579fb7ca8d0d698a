"""Structured Streaming jobs: the metric job, book rebuilding, alerts and quarantine."""
