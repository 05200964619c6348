"""Structured Streaming jobs over review files, the review feed and vote readings."""
