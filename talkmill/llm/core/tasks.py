"""Run vectorised code on bounded Arrow batches in Spark tasks, and stage results between jobs."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import talkmill
from talkmill.paths import ScratchFolder
from talkmill.runtime import create_scratch_folder, session_settings

# Far below Spark's default, as vectorised code needs about 20x its input size in working memory.
BATCH_BYTES = 2**21
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_STAGING_CONF = {
    # Shuffle files are not needed once the result is written, so free their disk space immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_contexts_with_library = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    package_dir = Path(talkmill.__file__).parent
    # If the library was submitted as an archive, the executors already have it.
    if package_dir.is_dir() and spark.sparkContext not in _contexts_with_library:
        folder = create_scratch_folder(spark, "talkmill")
        archive = folder / f"{folder.name}.zip"
        archive.write_bytes(_zip_package(package_dir))
        spark.sparkContext.addPyFile(str(archive))
        _contexts_with_library.add(spark.sparkContext)


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map each non-empty Arrow batch of `rows` to one output batch with `schema`."""
    return flat_map_batches(rows, lambda batch: [func(batch)], schema)


def flat_map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Map each non-empty Arrow batch of `rows` to zero or more output batches with `schema`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from func(batch)

    prepare_session(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Map each group to an Arrow table with `schema`. The chosen `keys` must bound group size."""
    prepare_session(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def materialize(rows: DataFrame) -> DataFrame:
    """Persist `rows` to shared storage for the rest of the run, so they survive executor loss."""
    return StagingArea().keep(rows)


class StagingArea:
    """Context manager that stages intermediate results in shared storage and deletes them on exit."""

    def __init__(self):
        self._folders: list[ScratchFolder] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for folder in self._folders:
            folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and return a DataFrame that reads the staged files."""
        spark = rows.sparkSession
        self._folders.append(create_scratch_folder(spark, "step"))
        path = str(self._folders[-1] / "rows")
        with session_settings(spark, _STAGING_CONF):
            rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()
