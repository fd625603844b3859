"""Structured Streaming jobs over the survey response stream."""
