"""Idempotent batch jobs that read files or tables and write results."""
