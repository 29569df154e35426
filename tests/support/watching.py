"""Helpers for inspecting job execution and injecting failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from talkmill.paths import SharedPath
from talkmill.tables.log import LogTable


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


@contextmanager
def failing_call(target: type, method_name: str, call_no: int = 1) -> Iterator[None]:
    """Patch a method to raise `SimulatedCrash` instead of running on call number `call_no`."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call_no:
            raise SimulatedCrash(f"stopped at {method_name}")
        return original(*args, **kwargs)

    with patch.object(target, method_name, crash_on_nth_call):
        yield


@contextmanager
def stopped_at(target: type, method_name: str, call_no: int = 1) -> Iterator[None]:
    """Apply `failing_call` and assert the crash propagates, even wrapped by a streaming query."""
    with failing_call(target, method_name, call_no), pytest.raises(
        Exception, match="stopped at"
    ):
        yield


@contextmanager
def stopped_after(target: type, method_name: str) -> Iterator[None]:
    """Like `stopped_at`, but crash after the method's first call completes."""
    original = getattr(target, method_name)

    def crash_after_call(*args, **kwargs):
        original(*args, **kwargs)
        raise SimulatedCrash(f"stopped after {method_name}")

    with patch.object(target, method_name, crash_after_call), pytest.raises(
        SimulatedCrash
    ):
        yield


def unregister_day(log: LogTable, log_date: str) -> None:
    """Drop a partition from the catalog, as if a write crashed just after committing its files."""
    log.spark.sql(f"ALTER TABLE {log.name} DROP PARTITION (log_date = '{log_date}')")


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession.sql("EXPLAIN FORMATTED FROM {frame}", frame=df).first()[0]


def get_pushed_filters(df: DataFrame) -> str:
    """Return the filters pushed down to the file scans of `df`."""
    return " ".join(
        line for line in get_query_plan(df).splitlines() if "PushedFilters" in line
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of `df`."""
    with_partition_ids = df.withColumn("_task", spark_partition_id()).toArrow()
    return max(
        with_partition_ids["_task"].value_counts().field("counts").to_pylist()
    ) / len(with_partition_ids)


def local(path: SharedPath) -> Path:
    return Path(str(path).removeprefix("file:"))


def list_data_files(base_dir: SharedPath, pattern: str = "**") -> set[Path]:
    """Return the Parquet files in the subdirectories of `base_dir` that match `pattern`."""
    return set(local(base_dir).glob(f"{pattern}/*.parquet"))
