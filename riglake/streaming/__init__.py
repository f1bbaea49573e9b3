"""Structured Streaming versions of the ingest jobs, for append-only sources.

These jobs never drop late data. Their writes are idempotent and independent of arrival order, so replaying
a micro-batch after a restart has no effect.
"""
