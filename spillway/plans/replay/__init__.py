"""Predefined queries over the fallback store's backlog."""
