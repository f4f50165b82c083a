"""Alerts, backfill planning and cleanup, derived from the task log."""
