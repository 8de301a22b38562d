"""Structured Streaming versions of the screens and running counts, with checkpoints."""
