"""Spark session utilities for scratch storage, lineage truncation and scoped configuration."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from talkmill.paths import ScratchFolder, SharedPath


def new_id(prefix: str) -> str:
    """Generate a unique run or batch ID; IDs with the same prefix sort by creation time."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="talkmill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return SharedPath(spark, checkpoint_dir).absolute()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Create an empty directory in shared storage that lasts until the application ends."""
    return ScratchFolder(get_shared_folder(spark) / new_id(prefix))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared directory and read it back, so it is computed only once.

    Use this for results that are reused. Unlike a cache, the files survive executor loss, allow
    column pruning per reader, and give the planner an accurate size for choosing join strategies.
    """
    return _round_trip_parquet(df, create_scratch_folder(df.sparkSession, "step"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on exit so long-running streams don't accumulate files."""
    folder = create_scratch_folder(df.sparkSession, "step")
    try:
        yield _round_trip_parquet(df, folder)
    finally:
        folder.remove()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` to actions started inside the block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with `settings` as overrides, for streams that outlive a ``with`` block."""
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for key, value in (spark.conf.getAll | dict(settings)).items():
        if inherited_settings.get(key) != value:
            session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent `steps` in threads so their jobs share the cluster; return their results.

    The steps must not modify the session configuration.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _round_trip_parquet(df: DataFrame, folder: SharedPath) -> DataFrame:
    path = str(folder / "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
