"""DataFrame operators used to build the jobs.

Each operator assumes the data may be skewed, with one key holding a large share of the rows, and
documents how it avoids processing such a hot key in a single task.
"""
