"""Restartable Structured Streaming versions of the incremental flows."""
