"""Transform the chat and prediction exports into the rows that a load should write.

The order of the steps affects the result: rows are first filtered by the cutoff, then deduplicated
by id, and only then are predictions joined to their chats.

A single pass over a few narrow columns profiles the exports. It collects the run's counts and the
statistics that keep the main pass small and balanced: the id ranges used to prune the log and chat
scans, and whether the chat join key may be skewed.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date
from enum import StrEnum
from functools import reduce
from math import inf
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from talkmill.operators.classify import classify
from talkmill.operators.cleaning import (
    NON_BLANK_PREFIX,
    clean_scores,
    is_after_cutoff,
    is_unparseable,
    parse_timestamps,
    get_string_time_columns,
    format_timestamps,
    add_non_blank_flags,
    drop_non_blank_flags,
)
from talkmill.operators.dedup import first_delivered
from talkmill.operators.key_ranges import KeyRanges, band_aggregates, build_band_sql
from talkmill.operators.lookup import (
    HOT_KEY_ROWS,
    find_hot_keys,
    lookup_join,
    prefilter_by_keys,
)
from talkmill.runtime import materialize, run_concurrently
from talkmill.schemas import (
    CHAT_LAYOUT,
    EXPORT_DATE,
    PREDICTION_LAYOUT,
    SOURCE_ORDER,
    TIME_COLUMNS,
    ExportLayout,
    quoted,
    require_columns,
    require_same_type,
    with_lower_case_names,
)
from talkmill.tables.catalog_log import CatalogLog
from talkmill.tables.log import LogTable, SchemaPolicy

# Null for a new id, true if the id was stored before this load, and false if it was written by an
# interrupted attempt of the same load.
IS_ALREADY_STORED = "_stored_before"

# Chat timestamp columns that are compared with the cutoff.
CHAT_TIME_COLUMNS = ("created_time",)

# Export columns with this suffix are artifacts of joining the two exports, and aren't loaded.
_JOIN_SUFFIX = "_chat"

# Minimum ratio of chats to predictions at which prefiltering chats before the shuffle pays off.
_SPARSE_REFERENCES = 2
# Up to this many predictions fit in a single join task, so no skew handling is needed.
_SMALL_BATCH = 2 * HOT_KEY_ROWS


class ChatScope(StrEnum):
    """Which chats an incremental load joins predictions against."""

    NEW = "new"  # chats after the cutoff; a new prediction on an older chat gets null chat columns
    ALL = "all"


@dataclass(frozen=True)
class LoadOptions:
    """Configuration options for a load."""

    chat_scope: ChatScope = ChatScope.NEW
    schema_policy: SchemaPolicy = SchemaPolicy.EVOLVE
    keep_export_date: bool = False


@dataclass(frozen=True)
class ExportCounts:
    """Row counts for both exports: total, after the cutoff, and missing an id or a timestamp.

    A value is missing if it was blank or unparseable. The latter are also counted separately.
    """

    chat_rows: int
    prediction_rows: int
    chats_after_filter: int
    predictions_after_filter: int
    chats_without_id: int
    chats_without_created_time: int
    predictions_without_id: int
    predictions_without_created_time: int
    predictions_without_last_updated_time: int
    chats_with_unreadable_id: int
    chats_with_unreadable_created_time: int
    predictions_with_unreadable_id: int
    predictions_with_unreadable_created_time: int
    predictions_with_unreadable_last_updated_time: int


@dataclass(frozen=True)
class LogBatch:
    """One output row per prediction id after the cutoff, flagged with `IS_ALREADY_STORED`."""

    counts: ExportCounts
    marked_rows: DataFrame


def filter_new_rows(flagged_rows: DataFrame) -> DataFrame:
    """Return the rows of a batch whose id is not yet in the log."""
    return flagged_rows.filter(f"{IS_ALREADY_STORED} IS NULL").drop(IS_ALREADY_STORED)


def read_stored_ids(log: LogTable | CatalogLog, load_id: str) -> DataFrame | None:
    """Read the log's ids for one load, as `plan_batch` expects; None if there is no log yet."""
    return log.ids(load_id).toDF("id", IS_ALREADY_STORED) if log.exists() else None


def pending_rows(
    chats: DataFrame,
    predictions: DataFrame,
    log: DataFrame,
    cutoff: str | None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Return the rows that the next load would append to `log`, without modifying any table."""
    stored_ids = log.selectExpr("id AS id", f"true AS {IS_ALREADY_STORED}")
    return filter_new_rows(
        plan_batch(chats, predictions, stored_ids, cutoff, options).marked_rows
    )


def plan_batch(
    chats: DataFrame,
    predictions: DataFrame,
    stored_ids: DataFrame | None,
    cutoff: str | None,
    options: LoadOptions = LoadOptions(),
    deduplicate: Callable[[DataFrame], DataFrame] = first_delivered,
) -> LogBatch:
    """Profile the exports and plan their log rows. `deduplicate` keeps one prediction per id."""
    chats, predictions = _validate_export(chats, CHAT_LAYOUT), _validate_export(
        predictions, PREDICTION_LAYOUT
    )
    _require_matching_id_types(chats, predictions, stored_ids)
    chat_cutoff = cutoff if ChatScope(options.chat_scope) is ChatScope.NEW else None
    (new_chats, chat_flag_dfs), (new_predictions, prediction_flag_dfs) = (
        run_concurrently(
            chats.sparkSession,
            lambda: _apply_cutoff("chat", chats, chat_cutoff, CHAT_TIME_COLUMNS),
            lambda: _apply_cutoff("prediction", predictions, cutoff, TIME_COLUMNS),
        )
    )
    profile = _BatchProfile(new_predictions, chat_flag_dfs + prediction_flag_dfs)
    counts = ExportCounts(
        *(profile.totals[field.name] for field in fields(ExportCounts))
    )
    candidate_chats = _prefilter_chats(
        new_chats, counts.chats_after_filter, new_predictions, profile
    )
    flagged = _deduplicate_and_flag_stored(
        new_predictions, stored_ids, profile, options, deduplicate
    )
    return LogBatch(
        counts, _enrich_predictions(flagged, first_delivered(candidate_chats), profile)
    )


def count_totals_by_date(
    chats: DataFrame, predictions: DataFrame
) -> dict[date, Counter]:
    """Compute the cutoff-independent `ExportCounts` of two typed exports, per export date."""
    totals = defaultdict(Counter)
    exports = ("chat", chats, CHAT_TIME_COLUMNS), (
        "prediction",
        predictions,
        TIME_COLUMNS,
    )
    for kind, typed, time_columns in exports:
        flags = lit(True).alias(f"{kind}_rows"), *_missing_value_flags(
            kind, typed, ["id", *time_columns]
        )
        flagged = typed.select(EXPORT_DATE, *flags)
        flag_names = flagged.columns[1:]
        for day, *counts in (
            flagged.groupBy(EXPORT_DATE).agg(*map(count_if, flag_names)).collect()
        ):
            totals[day].update(dict(zip(flag_names, counts)))
    return dict(totals)


@dataclass(frozen=True)
class DeduplicatedChats:
    """The first delivered row of each chat, materialized in id order for reuse across batches.

    Without a `count`, the chats are assumed to far outnumber those referenced by any batch.
    """

    rows: DataFrame
    count: float = inf

    @classmethod
    def from_export(cls, chats: DataFrame) -> Self:
        # Deduplication leaves each partition sorted by id, so id range filters skip most pages.
        rows = materialize(
            first_delivered(drop_non_blank_flags(_validate_export(chats, CHAT_LAYOUT)))
        )
        return cls(rows, rows.count())


def plan_micro_batch(
    chats: DeduplicatedChats,
    predictions: DataFrame,
    stored_ids: DataFrame | None,
    options: LoadOptions,
) -> DataFrame | None:
    """Plan the new log rows, or return None if `predictions` is empty. Cost scales with its size."""
    predictions = _validate_export(predictions, PREDICTION_LAYOUT)
    _require_matching_id_types(chats.rows, predictions, stored_ids)
    profile = _BatchProfile(predictions, [])
    if not profile.rows:
        return None
    candidate_chats = _prefilter_chats(chats.rows, chats.count, predictions, profile)
    flagged = _deduplicate_and_flag_stored(
        predictions, stored_ids, profile, options, first_delivered
    )
    return filter_new_rows(_enrich_predictions(flagged, candidate_chats, profile))


class _BatchProfile:
    """Key statistics for a batch of predictions, plus flag counts, computed in a single job.

    Each of `flag_dfs` has boolean columns, whose true values are counted by column name.
    """

    def __init__(self, batch: DataFrame, flag_dfs: Sequence[DataFrame]):
        keys = ("id", "id_chatlog")
        parts = [
            batch.selectExpr(
                "'rows' AS tags",
                build_band_sql(batch, "id"),
                "id",
                "NULL AS id_chatlog",
            ),
            batch.selectExpr(
                "''", build_band_sql(batch, "id_chatlog"), "NULL", "id_chatlog"
            ),
        ]
        for flag_df in flag_dfs:
            tags = ", ".join(f"if({name}, '{name}', NULL)" for name in flag_df.columns)
            parts.append(
                flag_df.selectExpr(f"concat_ws(' ', {tags})", "NULL", "NULL", "NULL")
            )
        key_stats = (struct(*band_aggregates(key)).alias(key) for key in keys)
        by_band = reduce(DataFrame.union, parts).groupBy("tags", "band")
        bands = by_band.agg(F.count("*").alias("rows"), *key_stats).collect()

        self.totals = Counter()
        for band in bands:
            self.totals.update(dict.fromkeys(band.tags.split(), band.rows))
        self.rows = self.totals["rows"]
        self.ids, self.references = (
            KeyRanges.from_bands(b[key] for b in bands) for key in keys
        )
        self._batch = batch

    def hot_chats(self) -> list:
        return find_hot_keys(
            self._batch, "id_chatlog", at_most=self.references.most_copies
        )


def _validate_export(export: DataFrame, layout: ExportLayout) -> DataFrame:
    require_columns(export, [SOURCE_ORDER, *layout.required], f"the {layout.kind} rows")
    suffixed_columns = [name for name in export.columns if name.endswith(_JOIN_SUFFIX)]
    return with_lower_case_names(export.drop(*suffixed_columns))


def _require_matching_id_types(
    chats: DataFrame, predictions: DataFrame, stored_ids: DataFrame | None
) -> None:
    require_same_type(chats, "id", predictions, "id_chatlog")
    if stored_ids is not None:
        require_same_type(stored_ids, "id", predictions, "id")


def _apply_cutoff(
    kind: str, export: DataFrame, cutoff: str | None, time_columns: Sequence[str]
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the export rows that pass the cutoff, and the flag DataFrames for `ExportCounts`."""
    typed = parse_timestamps(add_non_blank_flags(export))
    passes_cutoff = is_after_cutoff(typed, cutoff, time_columns)
    checked_columns = [name for name in ("id", *time_columns) if name in typed.columns]
    new_or_incomplete = typed.filter(
        passes_cutoff | expr(" OR ".join(f"{name} IS NULL" for name in checked_columns))
    )
    if cutoff and get_string_time_columns(export):
        # The cutoff can't be pushed down on string timestamps, so parse once for all later passes.
        new_or_incomplete = materialize(new_or_incomplete)
    flag_dfs = [
        export.selectExpr(f"true AS {kind}_rows"),
        new_or_incomplete.select(
            passes_cutoff.alias(f"{kind}s_after_filter"),
            *_missing_value_flags(kind, typed, checked_columns),
        ),
    ]
    return (
        drop_non_blank_flags(
            new_or_incomplete.filter(passes_cutoff) if cutoff else export
        ),
        flag_dfs,
    )


def _missing_value_flags(
    kind: str, typed: DataFrame, columns: Sequence[str]
) -> list[Column]:
    """Build null and unparseable flags for each of `columns` present in the DataFrame."""
    checked_columns = [name for name in columns if name in typed.columns]
    flags = [isnull(name).alias(f"{kind}s_without_{name}") for name in checked_columns]
    flagged_columns = [
        name for name in checked_columns if NON_BLANK_PREFIX + name in typed.columns
    ]
    return flags + [
        is_unparseable(name).alias(f"{kind}s_with_unreadable_{name}")
        for name in flagged_columns
    ]


def _prefilter_chats(
    chats: DataFrame, count: int, batch: DataFrame, profile: _BatchProfile
) -> DataFrame:
    """Prune the scan of `count` chats to a superset of those that the batch references."""
    if count < _SPARSE_REFERENCES * profile.rows:
        return chats
    in_range = chats.filter(profile.references.hold("id") | isnull("id"))
    return prefilter_by_keys(in_range, "id", batch.select("id_chatlog"), profile.rows)


def _deduplicate_and_flag_stored(
    batch: DataFrame,
    stored_ids: DataFrame | None,
    profile: _BatchProfile,
    options: LoadOptions,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one typed prediction per id, with `IS_ALREADY_STORED`. Few log ids are shuffled."""
    deduplicated = deduplicate(parse_timestamps(batch)).drop(SOURCE_ORDER)
    if not options.keep_export_date:
        deduplicated = deduplicated.drop(EXPORT_DATE)
    if stored_ids is None:
        return deduplicated.selectExpr("*", f"boolean(NULL) AS {IS_ALREADY_STORED}")
    already_stored = bool_or(IS_ALREADY_STORED).alias(IS_ALREADY_STORED)
    in_range = stored_ids.filter(profile.ids.hold("id"))
    candidates = prefilter_by_keys(in_range, "id", batch.select("id"), profile.rows)
    # A plain equi-join reuses the partitioning by id; a null-safe one would shuffle again.
    flagged = deduplicated.join(
        candidates.groupBy("id").agg(already_stored), "id", "left"
    )
    if profile.ids.count == profile.rows:
        return flagged
    null_id_row = (
        stored_ids.filter("id IS NULL").orderBy(desc(IS_ALREADY_STORED)).head()
    )
    null_id_stored = null_id_row and null_id_row[IS_ALREADY_STORED]
    flag = when(expr("id IS NULL"), null_id_stored).otherwise(col(IS_ALREADY_STORED))
    return flagged.withColumn(IS_ALREADY_STORED, flag)


def _enrich_predictions(
    predictions: DataFrame, unique_chats: DataFrame, profile: _BatchProfile
) -> DataFrame:
    """Add chat columns and the final intent to typed predictions, in the log's storage format.

    `unique_chats` has one row per id, and the join is null-safe. Where both exports have a column,
    the prediction's takes precedence. All other columns pass through.
    """
    excluded_columns = {*predictions.columns, SOURCE_ORDER, EXPORT_DATE}
    chat_columns = [
        quoted(name) for name in unique_chats.columns if name not in excluded_columns
    ]
    chats = parse_timestamps(unique_chats.selectExpr("id AS id_chatlog", *chat_columns))
    if profile.rows > _SMALL_BATCH:
        joined = lookup_join(predictions, chats, "id_chatlog", profile.hot_chats())
    else:
        join_condition = predictions.id_chatlog.eqNullSafe(chats.id_chatlog)
        joined = predictions.join(chats, join_condition, "left").drop(chats.id_chatlog)
    return format_timestamps(classify(clean_scores(joined)))
