"""Structured Streaming jobs: bronze loads, crash counts, daily arrivals and the current law table."""
