"""Structured Streaming jobs over the subscription change feed."""
