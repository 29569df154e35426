"""Compare Spark results with DuckDB or pure Python results computed from the same tables."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a Parquet table in `data_dir` without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_duckdb_table(statement: str, data_dir: str) -> pa.Table:
    """Run `statement` in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(statement))


def query_duckdb_rows(statement: str, data_dir: str) -> list[dict]:
    return query_duckdb_table(statement, data_dir).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_query_matches_sql(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    statement: str,
    data_dirs: Sequence[str],
) -> None:
    """Check `query` against DuckDB on all data directories concurrently, in separate sessions."""

    def compare(data_dir: str) -> None:
        try:
            assert_matches_sql(query(spark.newSession(), data_dir), statement, data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(compare, data_dirs))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `df` matches the DuckDB result. Column order matters; row order does not."""
    expected = query_duckdb_table(statement, data_dir)
    assert df.columns == expected.column_names
    assert_rows(df, [tuple(row.values()) for row in expected.to_pylist()])


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` has exactly the `expected` rows, in any order, within float tolerance."""
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_dicts(df)), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _rows_equal(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first (found, wanted): {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def _rows_equal(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(map(_values_equal, actual, expected))


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Sort by floats last so that rounding differences can't reorder rows with different keys."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]
