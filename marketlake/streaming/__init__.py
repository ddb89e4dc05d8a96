"""Structured Streaming jobs over the shop and click tables."""
