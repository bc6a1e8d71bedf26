"""Structured Streaming jobs: scoring requests as they arrive."""
