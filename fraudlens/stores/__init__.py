"""State shared across jobs and runs, persisted as Parquet tables."""
