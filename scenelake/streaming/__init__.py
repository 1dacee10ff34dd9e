"""Incremental (Structured Streaming) catalog stages."""
