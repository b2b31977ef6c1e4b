"""Structured Streaming jobs that update results incrementally."""
