"""Structured Streaming jobs over landing rating and tag events."""
