"""Readers for external sources: export directories, workbooks and console output."""
