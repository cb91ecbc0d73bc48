"""Predefined queries over the request log, delivery reports and browser buffers."""
