"""Structured Streaming jobs over the interaction topics."""
