"""Structured Streaming jobs over rating rows that arrive over time."""
