"""Structured Streaming jobs: checkpointed, restartable, idempotent per micro-batch."""
