"""Structured Streaming jobs that load landed responses as they arrive."""
