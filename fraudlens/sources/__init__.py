"""I/O for tables, raw files, archives, message topics and the shared workspace."""
