"""Structured Streaming versions of the card transaction jobs."""
