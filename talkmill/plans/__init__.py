"""Batch jobs that load and repair the log, maintain daily statistics and serve the dashboard."""
