"""Preparing text for training language models: cleaning, deduplication, scoring, formatting and encoding."""
