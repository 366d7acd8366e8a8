"""Structured Streaming jobs for search-as-you-type requests."""
