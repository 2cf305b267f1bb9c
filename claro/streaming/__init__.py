"""Structured Streaming jobs with checkpoints and exactly-once batch sinks."""
