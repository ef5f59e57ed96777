"""Batch jobs that modify a warehouse, and their dry runs on a working copy."""
