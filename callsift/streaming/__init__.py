"""Structured Streaming jobs that watch a directory and resume from their checkpoints."""
