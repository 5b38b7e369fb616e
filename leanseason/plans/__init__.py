"""Batch jobs that read, transform and commit tables."""
