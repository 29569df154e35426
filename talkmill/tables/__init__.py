"""Persistent state: log and statistics tables, the load checkpoint and run history."""
