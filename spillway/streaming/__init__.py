"""Structured Streaming jobs. Each takes streams and sinks, starts a query and returns it."""
