"""Structured Streaming jobs. Each resumes from its checkpoint and tolerates batch retries."""
