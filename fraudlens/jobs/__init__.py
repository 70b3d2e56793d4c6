"""Batch jobs. Each takes storage paths, logs its results and is safe to rerun after an interruption."""
