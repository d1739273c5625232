"""Jobs that modify stored tables: loads, builds, merges and repairs."""
