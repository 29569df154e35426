"""Upsert predictions into the log: insert new ones and update those that were rescored."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from talkmill.operators.days import LOG_DATE
from talkmill.operators.dedup import latest_versions
from talkmill.operators.lookup import find_hot_keys, lookup_join, prefilter_by_keys
from talkmill.plans.log_batch import (
    IS_ALREADY_STORED,
    ChatScope,
    LoadOptions,
    LogBatch,
    filter_new_rows,
    plan_batch,
    read_stored_ids,
)
from talkmill.plans.log_load import LoadReport, MeteredBatch
from talkmill.runtime import materialized, new_id
from talkmill.schemas import SCORE_COLUMNS
from talkmill.tables.log import LOAD_ID, UPDATED_BY, LogTable, is_on
from talkmill.tables.store import LogStore

TASK_NAME = "log_upsert"

# Columns that rescoring can change. A stored row keeps its creation time and chat columns.
UPDATED_COLUMNS = ("intent_name", *SCORE_COLUMNS, "last_updated_time", "final_intent")

# Broadcast up to this many updates (about 200 bytes each) to avoid shuffling the log.
MAX_BROADCAST_UPDATES = 250_000

_MICROSECOND_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def upsert_log(
    chats: DataFrame,
    predictions: DataFrame,
    store: LogStore,
    load_id: str | None = None,
) -> LoadReport:
    """Merge the latest version of every prediction after the cutoff into the log.

    New ids are joined against all chats and inserted; for existing ids, every stored row is
    updated. In the report, ``already_stored`` counts the updated ids. An interrupted merge can be
    safely retried. An input that was already merged is detected by its fingerprint and skipped:
    with the cutoff now advanced, replaying it could select an older version of an id.
    """
    load_id = load_id or new_id("upsert")
    with store.history.attempt(TASK_NAME, load_id) as metrics:
        cutoff = store.checkpoint.read()
        stored_ids = read_stored_ids(store.log, load_id)
        options = LoadOptions(chat_scope=ChatScope.ALL)
        batch = plan_batch(
            chats, predictions, stored_ids, cutoff, options, latest_versions
        )
        marker_file = (
            store.checkpoint.folder / "merged" / _compute_fingerprint(predictions)
        )
        if marker_file.exists():
            cutoff_after = max(cutoff or "", marker_file.read_text()) or None
            report = LoadReport(
                *asdict(batch.counts).values(), load_id, cutoff, cutoff_after
            )
            metrics.update(asdict(report), updated_rows=0, merged_before=True)
        else:
            report, updated_rows = _upsert_batch(store.log, batch, load_id, cutoff)
            metrics.update(asdict(report), updated_rows=updated_rows)
            marker_file.publish_text(report.cutoff_after or "")
        if report.cutoff_after != cutoff:
            store.checkpoint.save(report.cutoff_after)
    return report


def read_with_merge_outcome(log: LogTable, load_id: str) -> DataFrame:
    """Read the full log with each row's outcome in the given merge: inserted, updated or kept."""
    outcome = (
        when(col(LOAD_ID) == load_id, "inserted")
        .when(col(UPDATED_BY) == load_id, "updated")
        .otherwise("kept")
    )
    rows = log.read_with_lineage().withColumn("outcome", outcome)
    return rows.drop(LOAD_ID, UPDATED_BY, LOG_DATE)


def _compute_fingerprint(rows: DataFrame) -> str:
    """Compute a fingerprint of all values in `rows`, independent of row order."""
    row_hash = xxhash64(
        to_json(struct("*"), {"timestampNTZFormat": _MICROSECOND_TIME_FORMAT})
    )
    return "{}_{}".format(
        *rows.agg(count("*"), F.sum(row_hash.cast("decimal(20)"))).first()
    )


def _upsert_batch(
    log: LogTable, batch: LogBatch, load_id: str, cutoff: str | None
) -> tuple[LoadReport, int]:
    """Upsert the batch; return the report and the number of rows updated."""
    metered, updated_rows = MeteredBatch(batch), 0
    with materialized(metered.rows) as changes:
        report = metered.report(load_id, cutoff)
        if stored_id_count := report.already_stored:
            for table in log.with_archive():
                updated_rows += _update(
                    table, changes.filter(IS_ALREADY_STORED), stored_id_count, load_id
                )
        if report.written_rows:
            log.append(filter_new_rows(changes), load_id)
    return report, updated_rows


def _update(log: LogTable, changes: DataFrame, id_count: int, load_id: str) -> int:
    """Rewrite only the partitions that contain a changed id; return the number of rows updated."""
    stored = log.read_with_lineage()
    changes = changes.withColumn(UPDATED_BY, lit(load_id))
    common_columns = set(changes.columns) & set(stored.columns)
    columns = [
        name for name in (*UPDATED_COLUMNS, UPDATED_BY) if name in common_columns
    ]
    updates = changes.select("id", struct(*columns).alias("_update"))
    matches_per_day = _count_matches_per_day(stored, updates.select("id"), id_count)
    if not matches_per_day:
        return 0
    rows_to_rewrite = stored.filter(is_on(matches_per_day))
    if id_count <= MAX_BROADCAST_UPDATES:
        joined = rows_to_rewrite.join(broadcast(updates), "id", "left")
    else:
        joined = lookup_join(
            rows_to_rewrite, updates, "id", find_hot_keys(rows_to_rewrite, "id")
        )
    update_exprs = {
        name: expr(f"if(_update IS NULL, {name}, _update.{name})") for name in columns
    }
    log.rewrite(matches_per_day, joined.withColumns(update_exprs), load_id)
    return sum(matches_per_day.values())


def _count_matches_per_day(
    stored: DataFrame, ids: DataFrame, id_count: int
) -> dict[date | None, int]:
    """Count the stored rows that match `ids` per day, omitting days with no matches."""
    row_counts = (
        prefilter_by_keys(stored, "id", ids, id_count).groupBy("id", LOG_DATE).count()
    )
    return dict(
        row_counts.join(ids, "id", "semi").groupBy(LOG_DATE).sum("count").collect()
    )
