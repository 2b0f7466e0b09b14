"""Structured Streaming jobs: the load, the backlog feed and daily sales as streams."""
