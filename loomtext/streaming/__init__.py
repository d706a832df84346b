"""Structured Streaming jobs over the live text feed."""
