"""Structured Streaming versions of the batch analyses."""
