"""Operators for the fallback store's backlog: stored records, replay order and delivery to the log."""
