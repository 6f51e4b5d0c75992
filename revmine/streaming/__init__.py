"""Structured Streaming jobs that keep review statistics current."""
