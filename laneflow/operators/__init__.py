"""Reusable DataFrame steps: deduplication, batch-ordered lateness, joins."""
