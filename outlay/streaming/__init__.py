"""Structured Streaming jobs: the strict clean, category spending and drill-down requests."""
