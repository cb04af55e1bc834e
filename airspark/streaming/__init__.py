"""Structured Streaming versions of the load, merge and report jobs."""
