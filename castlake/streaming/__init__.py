"""Incremental versions of the counting queries, as Structured Streaming jobs."""
