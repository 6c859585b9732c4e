"""Structured Streaming jobs whose running aggregates live in checkpointed state."""
