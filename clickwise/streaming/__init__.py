"""Incremental jobs: Structured Streaming over arriving files and idempotent batch merges."""
