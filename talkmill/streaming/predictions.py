"""Streaming jobs that consume raw predictions."""

from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from talkmill.operators.classify import classify
from talkmill.operators.cleaning import parse_timestamps, format_timestamps
from talkmill.operators.dedup import first_delivered
from talkmill.operators.lookup import prefilter_by_keys
from talkmill.plans.log_batch import (
    DeduplicatedChats,
    LoadOptions,
    plan_micro_batch,
    read_stored_ids,
)
from talkmill.schemas import SOURCE_ORDER
from talkmill.streaming.runner import StreamRun, with_validated_source_order
from talkmill.tables.batches import BatchTable, KeyedTable
from talkmill.tables.log import LogTable
from talkmill.tables.stats import FallbackStats
from talkmill.tables.warehouse import Warehouse


def stream_log_load(
    predictions_df: DataFrame,
    chats_df: DataFrame,
    log: LogTable,
    run: StreamRun,
    options: LoadOptions = LoadOptions(),
) -> StreamingQuery:
    """Append the first row of each prediction id to the log, enriched from the static `chats_df`.

    Stream progress replaces the time cutoff, so late rows are loaded too. Predictions are
    deduplicated against the log itself. Chats are read and deduplicated once, in the first batch,
    so if new chats keep arriving, run the stream on a schedule without a trigger interval.
    """
    get_deduplicated_chats = cache(partial(DeduplicatedChats.from_export, chats_df))

    def append_batch(batch_df: DataFrame, batch_id: str) -> None:
        new_rows_df = plan_micro_batch(
            get_deduplicated_chats(), batch_df, read_stored_ids(log, batch_id), options
        )
        if new_rows_df is not None:
            log.append(new_rows_df, batch_id, options.schema_policy)

    return run.start(with_validated_source_order(predictions_df), append_batch)


def get_counted_ids_table(stats: FallbackStats, warehouse: Warehouse) -> BatchTable:
    """Return the table of ids already counted in `stats`, used to detect even very late duplicates."""
    schema = "id bigint, created_time string, final_intent string"
    return BatchTable(warehouse, f"{stats.name}_counted", schema)


def stream_fallback_stats(
    predictions_df: DataFrame,
    stats: FallbackStats,
    warehouse: Warehouse,
    run: StreamRun,
) -> StreamingQuery:
    """Aggregate the first row per prediction id into the daily fallback table, bypassing the log."""
    counted_ids_table = get_counted_ids_table(stats, warehouse)

    def aggregate_batch(batch_df: DataFrame, batch_id: str) -> None:
        row_count, min_id, max_id = batch_df.selectExpr(
            "count(*)", "min(id)", "max(id)"
        ).first()
        in_range = col("id").between(min_id, max_id) | col("id").isNull()
        seen_ids_df = (
            counted_ids_table.read_without(batch_id)
            .filter(in_range)
            .selectExpr("id AS seen_id")
        )
        seen_ids_df = prefilter_by_keys(
            seen_ids_df, "seen_id", batch_df.select("id"), row_count
        )
        new_rows_df = first_delivered(batch_df).join(
            seen_ids_df, expr("id <=> seen_id"), "anti"
        )
        counted_ids_table.write(
            format_timestamps(parse_timestamps(new_rows_df)), batch_id
        )
        stats.accumulate(counted_ids_table.read_batch(batch_id), batch_id)

    classified_df = classify(with_validated_source_order(predictions_df))
    return run.start(
        classified_df.select(SOURCE_ORDER, "id", "created_time", "final_intent"),
        aggregate_batch,
    )


class LatestPredictions:
    """The latest version of each prediction by update time, with ties broken by source order.

    Selecting the latest version and counting versions are both associative, so each batch upserts
    only its own latest row per id, and batch order doesn't matter.
    """

    _COLUMNS = (
        f"id bigint, {SOURCE_ORDER} bigint, id_chatlog bigint, last_updated_time timestamp_ntz, "
        "final_intent string, rows_seen bigint"
    )
    _VERSION = ("last_updated_time", SOURCE_ORDER, "id_chatlog", "final_intent")

    def __init__(self, warehouse: Warehouse, name: str = "latest_predictions"):
        latest_version = f"max(struct({', '.join(self._VERSION)}))"
        merge_exprs = {column: f"{latest_version}.{column}" for column in self._VERSION}
        self.table = KeyedTable(
            warehouse,
            name,
            self._COLUMNS,
            merge_exprs | {"rows_seen": "sum(rows_seen)"},
        )

    def read(self) -> DataFrame:
        """Return the latest row per id, with the number of rows seen for that id."""
        return self.table.read()

    def follow(self, predictions_df: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that upserts incoming predictions, ignoring rows with a null id."""
        validated_df = with_validated_source_order(predictions_df, numbered=True)
        typed_df = parse_timestamps(
            validated_df.filter("id IS NOT NULL").drop("created_time")
        )
        versions_df = classify(typed_df).selectExpr(
            "id", *self._VERSION, "1L AS rows_seen"
        )
        return run.start(versions_df, self.table.upsert)
