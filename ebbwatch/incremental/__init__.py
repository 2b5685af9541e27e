"""Persisted tables that ingest new, late-arriving and restated data without a full rebuild."""
