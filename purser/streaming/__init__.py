"""Structured Streaming versions of the ingestion, cleaning and rate jobs."""
