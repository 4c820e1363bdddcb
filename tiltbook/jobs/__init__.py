"""Idempotent batch jobs that write tables. Rerunning a job does not add duplicates."""
