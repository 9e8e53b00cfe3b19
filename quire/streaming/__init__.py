"""Structured Streaming versions of the corpus jobs, restartable from their checkpoints."""
