"""Structured Streaming versions of the observation steps."""
