"""Checkpoint for incremental log loads: the high-water mark of the loaded exports."""

import json
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, try_parse_json, try_variant_get

from talkmill.functions.times import format_iso_time, parse_iso_time
from talkmill.paths import SharedPath

# The only field in a checkpoint file, formatted as yyyy-MM-ddTHH:mm:ss.
CUTOFF_FIELD = "last_processed_timestamp"


def get_max_cutoff(versions_df: DataFrame) -> str | None:
    """Return the latest valid cutoff among checkpoint file versions, given as ``json_text``.

    Empty, truncated and malformed versions are ignored, as are those whose cutoff moved backwards.
    """
    # The parser ignores trailing content, so wrap each text in an array ending in a unique sentinel.
    # The sentinel is the second element only if the text is exactly one well-formed document.
    sentinel = uuid.uuid4().hex
    parsed = try_parse_json(concat(lit("["), "json_text", lit(f',"{sentinel}"]')))
    valid_df = versions_df.filter(try_variant_get(parsed, "$[1]", "string") == sentinel)
    cutoff = parse_iso_time(try_variant_get(parsed, f"$[0].{CUTOFF_FIELD}", "string"))
    return valid_df.agg(format_iso_time(F.max(cutoff))).first()[0]


class Checkpoint:
    """Stores each cutoff in a JSON file named after it. The greatest cutoff is the current one.

    Files are never overwritten, so an interrupted save can't corrupt the checkpoint, and the cutoff
    never moves backwards.
    """

    def __init__(self, spark: SparkSession, folder: str | SharedPath):
        self.folder = SharedPath(spark, folder).absolute()

    def read(self) -> str | None:
        """Return the cutoff as ``yyyy-MM-ddTHH:mm:ss``, or None if a full load is needed."""
        versions = self.folder.children("cutoff-*.json")
        return json.loads(versions[-1].read_text())[CUTOFF_FIELD] if versions else None

    def save(self, cutoff: str) -> None:
        """Record that all data up to the ISO timestamp `cutoff`, in whole seconds, is loaded."""
        timestamp = (
            datetime.fromisoformat(cutoff)
            .replace(tzinfo=None)
            .isoformat(timespec="seconds")
        )
        path = self.folder / f"cutoff-{timestamp.replace(':', '')}.json"
        if not path.exists():
            path.publish_text(json.dumps({CUTOFF_FIELD: timestamp}))
