"""Batch jobs that write or update stored tables."""
