"""Structured Streaming jobs with checkpointed state: first per key, counts, arrival joins."""
