"""Structured Streaming jobs that keep results current as events arrive."""
