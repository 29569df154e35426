"""Job run history: the task, timing, status and metrics of each attempt."""

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame

from talkmill import schemas
from talkmill.paths import SharedPath
from talkmill.tables.warehouse import Warehouse, validate_batch_id, validate_name

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

_SCHEMA = f"{schemas.TASK_RUNS_SCHEMA}, run_key string, figures map<string, string>"


class RunHistory:
    """Stores one JSON record per attempt in the ``runs`` subfolder of a warehouse or folder."""

    def __init__(self, root: Warehouse | SharedPath):
        self.spark = root.spark
        self.folder = (root.folder if isinstance(root, Warehouse) else root) / "runs"

    def read(self) -> DataFrame:
        """Read all attempts. An attempt whose process was killed stays ``RUNNING``."""
        self.folder.make_folder()
        runs_df = self.spark.read.schema(_SCHEMA).json(str(self.folder))
        return runs_df.filter("run_id IS NOT NULL")

    @contextmanager
    def attempt(self, task_name: str, run_key: str) -> Iterator[dict]:
        """Record the enclosed block as a task attempt, yielding a dict for its metrics.

        `run_key` identifies the unit of work, such as a load or a run date. Attempts with the same
        key are numbered from 1. Exceptions are recorded and re-raised.
        """
        prefix = f"{validate_name(task_name)}@{validate_batch_id(run_key)}@"
        attempt_no = 1
        while (self.folder / f"{prefix}{attempt_no}.json").exists():
            attempt_no += 1
        path = self.folder / f"{prefix}{attempt_no}.json"
        record = {
            "run_id": time.time_ns(),
            "task_name": task_name,
            "run_key": run_key,
            "attempt_no": attempt_no,
            "create_time": _now(),
            "run_state": RUNNING,
            "figures": {},
        }
        path.write_text(json.dumps(record))
        try:
            yield record["figures"]
        except BaseException as error:
            record.update(
                run_state=FAILED, error_message=f"{type(error).__name__}: {error}"
            )
            raise
        else:
            record.update(run_state=SUCCESS)
        finally:
            path.write_text(json.dumps(record | {"finish_time": _now()}, default=str))


def _now() -> str:
    return datetime.now().isoformat(timespec="milliseconds")
