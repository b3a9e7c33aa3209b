"""Structured Streaming jobs over landed rows, with checkpointed state."""
