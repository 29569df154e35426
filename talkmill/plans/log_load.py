"""Append new predictions to the log, then advance the checkpoint.

Data is written before the checkpoint, and ids already in the log are never written again. A run
can therefore be interrupted at any point and safely retried: it appends only the missing rows.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from talkmill.functions.times import format_iso_time
from talkmill.plans.log_batch import (
    IS_ALREADY_STORED,
    ExportCounts,
    LoadOptions,
    LogBatch,
    filter_new_rows,
    plan_batch,
    read_stored_ids,
)
from talkmill.runtime import new_id
from talkmill.tables.catalog_log import CatalogLog
from talkmill.tables.store import LogStore

TASK_NAME = "log_load"


@dataclass(frozen=True)
class LoadReport(ExportCounts):
    """Row counts that reconcile a load with its exports, and the checkpoint before and after.

    ``merged_rows`` counts the distinct prediction ids that passed the cutoff; each is included in
    either ``already_stored`` or ``written_rows``.
    """

    load_id: str
    cutoff_before: str | None
    cutoff_after: str | None
    merged_rows: int = 0
    already_stored: int = 0
    written_rows: int = 0
    written_with_sender: int = 0


class MeteredBatch:
    """A batch that collects metrics in the final stage of the first job that computes its `rows`.

    Spark applies the metrics of a final stage exactly once, even when tasks are retried.
    """

    def __init__(self, batch: LogBatch):
        self._counts = batch.counts
        self._observation = Observation()
        in_current_load = ~col(IS_ALREADY_STORED).eqNullSafe(True)
        sender_id, created_time = (
            (
                when(in_current_load, col(name))
                if name in batch.marked_rows.columns
                else lit(None)
            )
            for name in ("sender_id", "created_time")
        )
        self.rows = batch.marked_rows.observe(
            self._observation,
            count("*").alias("merged_rows"),
            count_if(~in_current_load).alias("already_stored"),
            count_if(in_current_load).alias("written_rows"),
            count(sender_id).alias("written_with_sender"),
            format_iso_time(F.max(created_time)).alias("newest"),
        )

    def report(self, load_id: str, cutoff: str | None) -> LoadReport:
        """Build the load report from the observed metrics. Call after `rows` have been written."""
        metrics = dict(self._observation.get)
        cutoff_after = max(filter(None, [cutoff, metrics.pop("newest")]), default=None)
        return LoadReport(
            *asdict(self._counts).values(), load_id, cutoff, cutoff_after, **metrics
        )


def load_log(
    chats: DataFrame,
    predictions: DataFrame,
    store: LogStore,
    options: LoadOptions = LoadOptions(),
    load_id: str | None = None,
    source_figures: Mapping[str, object] | None = None,
    totals: Mapping[str, int] | None = None,
) -> LoadReport:
    """Load the rows newer than the checkpoint, or all rows if there is no checkpoint yet.

    Stored rows never change, even if their prediction was updated. If there is no new data, neither
    the table nor the checkpoint is modified. Use ``store.log.read_load(report.load_id)`` to read
    the appended rows.

    Pass the scheduler's run id as `load_id`: a retry with the same id counts the rows written by
    the interrupted attempt, and so produces the same report and checkpoint as an uninterrupted run.
    A retry with a new id produces the same log; the checkpoint may lag, which is harmless.

    `source_figures` are metrics from the export reader, and are saved in the run history.
    A caller that has already filtered out rows before the checkpoint should pass the `totals` of
    the unfiltered exports, keyed by `ExportCounts` field name.
    """
    load_id = load_id or new_id("load")
    with store.history.attempt(TASK_NAME, load_id) as metrics:
        metrics.update(source_figures or {})
        cutoff = store.checkpoint.read()
        batch = plan_batch(
            chats, predictions, read_stored_ids(store.log, load_id), cutoff, options
        )
        if totals:
            batch = replace(batch, counts=replace(batch.counts, **totals))
        if batch.counts.predictions_after_filter:
            metered = MeteredBatch(batch)
            if schema_change := store.log.append(
                filter_new_rows(metered.rows), load_id, options.schema_policy
            ):
                metrics["schema_change"] = schema_change
            report = metered.report(load_id, cutoff)
        else:
            report = LoadReport(*asdict(batch.counts).values(), load_id, cutoff, cutoff)
        if report.cutoff_after != cutoff:
            store.checkpoint.save(report.cutoff_after)
        if isinstance(store.log, CatalogLog):
            store.log.settle()
        metrics.update(asdict(report))
    return report
