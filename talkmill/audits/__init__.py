"""Data quality checks for invalid timestamps, duplicates, dropped rows and stale statistics."""
