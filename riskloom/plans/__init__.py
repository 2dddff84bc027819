"""Batch jobs, grouped by use case."""
