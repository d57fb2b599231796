"""Structured Streaming jobs over flight extracts landed in the raw zone."""
