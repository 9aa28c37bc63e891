"""Structured Streaming jobs. Each reads a landing folder, keeps its progress in a checkpoint
folder and writes an idempotent or exactly-once sink, so a stopped job restarts where it left
off without losing or repeating work."""
