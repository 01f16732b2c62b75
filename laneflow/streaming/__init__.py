"""Structured Streaming runners for the report queries."""
