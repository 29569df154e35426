"""File-based streaming jobs that can stop and resume without losing or duplicating rows.

Exports arrive days late and late rows must not be dropped, which rules out watermarks. Without
watermarks, a state store grows unbounded. State that grows with the data is therefore kept in
tables, and each micro-batch writes idempotently under its own batch id: a replayed batch overwrites
or skips the output of its first attempt.
"""
