"""Structured Streaming jobs over the yard command log."""
