"""Structured Streaming jobs: raw loads and API page logs as streams."""
