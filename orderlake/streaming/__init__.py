"""Structured Streaming jobs: topic cleansing and metric aggregation."""
