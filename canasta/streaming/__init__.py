"""Structured Streaming jobs with checkpointed restart and idempotent keyed upserts."""
