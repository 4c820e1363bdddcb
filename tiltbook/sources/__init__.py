"""Readers and writers for the feed capture, the topic, the archive and the latest-value table."""
