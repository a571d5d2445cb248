"""Structured Streaming jobs: continuous bars and scored news, with checkpoints."""
