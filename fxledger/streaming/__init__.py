"""Structured Streaming jobs over the message stream and the raw log."""
