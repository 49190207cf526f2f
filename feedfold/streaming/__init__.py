"""Structured Streaming versions of the summaries."""
