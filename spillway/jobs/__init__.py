"""Batch jobs that run operators and write the results to logs, stores and tables."""
