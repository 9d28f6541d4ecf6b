"""Structured Streaming jobs that keep warehouse views current as exports arrive."""
