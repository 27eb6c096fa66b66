"""Structured Streaming jobs: the batch jobs re-expressed over arriving files."""
