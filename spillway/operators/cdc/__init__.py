"""Change data capture (CDC) operators for the log of inserts, updates and deletes on a page visits table."""
