"""Structured Streaming jobs that keep daily facts current as rows arrive."""
