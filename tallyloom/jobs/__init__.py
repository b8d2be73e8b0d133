"""Batch jobs that update stored tables. Each can be rerun after a failure."""
