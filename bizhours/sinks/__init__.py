"""Report outputs and shared storage."""
