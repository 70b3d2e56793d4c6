"""Structured Streaming jobs. Each keeps a checkpoint and resumes from it."""
