"""Structured Streaming jobs that incrementally update tables from raw data and resume from their checkpoints."""
