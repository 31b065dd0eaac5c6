"""Preparation of text corpora for training language models: scoring, cleaning, deduplication and mixing."""
