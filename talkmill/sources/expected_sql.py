"""Independent DuckDB reference SQL for validating the source queries."""

from talkmill.sql_parts import TYPED_PREDICTIONS

LANDED_PREDICTIONS = f"FROM {TYPED_PREDICTIONS}"
