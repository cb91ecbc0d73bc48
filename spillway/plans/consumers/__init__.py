"""Operational queries for the stream consumers."""
