"""Structured Streaming forms of the request and export jobs."""
