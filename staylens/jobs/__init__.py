"""Batch jobs that load, merge and publish tables."""
