"""Structured Streaming jobs over rating drop lines."""
