"""Structured Streaming jobs: the batch operators run over landing data."""
