"""Structured Streaming versions of the batch loads, for files that arrive during the day."""
