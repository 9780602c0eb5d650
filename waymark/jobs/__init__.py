"""Batch jobs that write to a store: ingestion, validation and repair."""
