"""Idempotent batch jobs that write tables, topics and files."""
