"""Predefined queries over the click log."""
