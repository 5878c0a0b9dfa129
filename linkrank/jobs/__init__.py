"""Batch jobs that write files or maintain stored tables."""
