"""Predefined queries over the change log and the baseline snapshot."""
