"""Structured Streaming jobs over the post and comment topics."""
