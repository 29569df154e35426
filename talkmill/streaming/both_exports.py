"""Build the log from the chat and prediction streams, allowing any amount of lag between them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from talkmill.operators.cleaning import format_timestamps
from talkmill.operators.days import LOG_DATE
from talkmill.operators.dedup import first_delivered
from talkmill.operators.key_ranges import KeyRanges
from talkmill.operators.lookup import find_hot_keys, lookup_join, prefilter_by_keys
from talkmill.plans.log_batch import (
    DeduplicatedChats,
    LoadOptions,
    plan_micro_batch,
    read_stored_ids,
)
from talkmill.runtime import materialized
from talkmill.schemas import (
    CHAT_LAYOUT,
    EXPORT_DATE,
    PREDICTION_LAYOUT,
    SOURCE_ORDER,
    TIME_COLUMNS,
    quoted,
    require_columns,
    require_same_type,
    with_lower_case_names,
)
from talkmill.streaming.runner import StreamRun, with_validated_source_order
from talkmill.tables.batches import BatchTable
from talkmill.tables.log import LOG_TABLE, UPDATED_BY, LogTable, is_on
from talkmill.tables.warehouse import Warehouse


class TwoStreamLogLoader:
    """Appends each prediction to the log immediately and backfills it when its chat arrives.

    Each export is deduplicated to the first row per id; ids are compared with null-safe equality.
    The table ``<name>_chats`` stores the deduplicated chats for future predictions. Once both
    streams have ended, the log equals the result of an initial full load of both exports.

    Each step of a batch derives its remaining work from the tables, so replays are idempotent.
    Late chats rewrite their predictions' date partitions, so prefer fewer, larger batches.
    """

    def __init__(self, warehouse: Warehouse, name: str = LOG_TABLE):
        self.log = LogTable(warehouse, name)
        self.chats = BatchTable(warehouse, f"{name}_chats")

    def follow(
        self, chats_df: DataFrame, predictions_df: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        """Consume two `stream_export` streams in one query, so the log has a single writer."""
        chats_df, predictions_df = map(
            with_lower_case_names, (chats_df, predictions_df)
        )
        require_columns(chats_df, CHAT_LAYOUT.required, "the arriving chats")
        require_columns(
            predictions_df, PREDICTION_LAYOUT.required, "the arriving predictions"
        )
        require_same_type(chats_df, "id", predictions_df, "id_chatlog")
        excluded_columns = {*predictions_df.columns, *TIME_COLUMNS, EXPORT_DATE} - {
            "id",
            SOURCE_ORDER,
        }
        events_df = _pack_as_struct(
            format_timestamps(chats_df.drop(*excluded_columns)), "chat"
        ).unionByName(
            _pack_as_struct(predictions_df, "prediction"), allowMissingColumns=True
        )
        return run.start(events_df, self._store)

    def _store(self, batch_df: DataFrame, batch_id: str) -> None:
        with materialized(batch_df) as events_df:
            new_chats_df = self._keep_new(_unpack_struct(events_df, "chat"), batch_id)
            if self.log.exists():
                self._complete_waiting(new_chats_df, batch_id)
            deduplicated_chats = DeduplicatedChats(self.chats.read())
            stored_ids = read_stored_ids(self.log, batch_id)
            new_rows_df = plan_micro_batch(
                deduplicated_chats,
                _unpack_struct(events_df, "prediction"),
                stored_ids,
                LoadOptions(),
            )
            if new_rows_df is not None:
                self.log.append(new_rows_df, batch_id)

    def _keep_new(self, chats_df: DataFrame, batch_id: str) -> DataFrame:
        """Store and return the chats whose ids were not seen in an earlier batch."""
        deduplicated_df = first_delivered(chats_df).drop(SOURCE_ORDER)
        self.chats.create_for(deduplicated_df)
        seen_ids_df = _prefilter_by_chat_ids(
            self.chats.read_without(batch_id), "id", chats_df
        ).selectExpr("id AS _seen")
        new_chats_df = deduplicated_df.join(seen_ids_df, expr("id <=> _seen"), "anti")
        self.chats.write(new_chats_df.sortWithinPartitions("id"), batch_id)
        return self.chats.read_batch(batch_id)

    def _complete_waiting(self, new_chats_df: DataFrame, batch_id: str) -> None:
        """Rewrite the date partitions that `new_chats_df` backfills. Only pending rows are joined."""
        self.log.recover()
        for table in self.log.with_archive():
            stored_df = table.read_with_lineage()
            chat_columns = [
                name
                for name in new_chats_df.columns
                if name in set(stored_df.columns) - {"id"}
            ]
            is_all_null = expr(_all_null_predicate(chat_columns))
            chats_df = new_chats_df.filter(~is_all_null).selectExpr(
                "id AS id_chatlog", *map(quoted, chat_columns)
            )
            candidates_df = _prefilter_by_chat_ids(
                stored_df.filter(is_all_null), "id_chatlog", new_chats_df
            )
            if days := _find_days_to_backfill(candidates_df, chats_df):
                affected_df = stored_df.filter(is_on(days))
                pending_df = affected_df.filter(is_all_null).drop(*chat_columns)
                backfilled_df = lookup_join(
                    pending_df,
                    chats_df,
                    "id_chatlog",
                    find_hot_keys(pending_df, "id_chatlog"),
                )
                updated_by = when(is_all_null, col(UPDATED_BY)).otherwise(batch_id)
                output_df = affected_df.filter(~is_all_null).unionByName(
                    backfilled_df.withColumn(UPDATED_BY, updated_by)
                )
                table.rewrite(days, output_df, batch_id)


def _pack_as_struct(export_df: DataFrame, name: str) -> DataFrame:
    fields = (quoted(field) for field in export_df.columns if field != SOURCE_ORDER)
    return with_validated_source_order(export_df).select(
        SOURCE_ORDER, struct(*fields).alias(name)
    )


def _unpack_struct(events_df: DataFrame, name: str) -> DataFrame:
    return events_df.filter(f"{name} IS NOT NULL").select(SOURCE_ORDER, f"{name}.*")


def _all_null_predicate(columns: Sequence[str]) -> str:
    return " AND ".join(["true", *(f"{quoted(name)} IS NULL" for name in columns)])


def _prefilter_by_chat_ids(df: DataFrame, key: str, chats_df: DataFrame) -> DataFrame:
    """Prune the scan of `df` to rows whose `key` is an id in `chats_df`; false positives may remain."""
    id_ranges = KeyRanges.of(chats_df, "id")
    in_range_df = df.filter(id_ranges.hold(key) | isnull(key))
    return prefilter_by_keys(
        in_range_df, key, chats_df.select("id").distinct(), id_ranges.count + 1
    )


def _find_days_to_backfill(pending_df: DataFrame, chats_df: DataFrame) -> list:
    pending_keys_df = pending_df.selectExpr(
        "id_chatlog AS _wanted", LOG_DATE
    ).distinct()
    matched_df = pending_keys_df.join(chats_df, expr("_wanted <=> id_chatlog"), "semi")
    return [day for (day,) in matched_df.select(LOG_DATE).distinct().collect()]
