"""Structured Streaming jobs over the queue of indicator-update messages."""
