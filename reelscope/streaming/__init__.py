"""Structured Streaming jobs over the activity logs and the catalog."""
