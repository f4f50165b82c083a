"""Ingestion plans: load parsed recordings into the event tables."""
