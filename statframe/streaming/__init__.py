"""Structured Streaming jobs over arriving event and measurement rows."""
