"""Streaming and incremental jobs that keep report tables up to date."""
