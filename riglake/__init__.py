"""Spark jobs that ingest, catalog and analyse robot capture sessions."""

__version__ = "0.1.0"
