"""Commands for running Structured Streaming jobs on file sources."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from talkmill import schemas
from talkmill.cli.invocation import Commands, Invocation, option
from talkmill.sources.exports import READ_OPTIONS
from talkmill.streaming.answers import AnswerMatches
from talkmill.streaming.both_exports import TwoStreamLogLoader
from talkmill.streaming.log_rows import (
    LOG_ROW_SCHEMA,
    MissRateWindows,
    UserSessions,
    stream_daily_stats,
)
from talkmill.streaming.predictions import (
    LatestPredictions,
    get_counted_ids_table,
    stream_fallback_stats,
    stream_log_load,
)
from talkmill.streaming.runner import StreamRun, stream_export, stream_folder
from talkmill.streaming.workbooks import WorkbookIngest
from talkmill.tables.batches import BatchTable, KeyedTable

COMMANDS = Commands()

STREAMS: dict[str, Callable[[Invocation, StreamRun], StreamingQuery]] = {
    "log": lambda ctx, run: stream_log_load(
        _read_prediction_stream(ctx), ctx.chats, ctx.store.log, run
    ),
    "both-exports": lambda ctx, run: TwoStreamLogLoader(
        ctx.warehouse, ctx.args.log_table
    ).follow(
        _chats(ctx, by_path=True), _read_prediction_stream(ctx, by_path=True), run
    ),
    "fallback-stats": lambda ctx, run: stream_fallback_stats(
        _read_prediction_stream(ctx), ctx.fallback_stats, ctx.warehouse, run
    ),
    "latest-predictions": lambda ctx, run: LatestPredictions(ctx.warehouse).follow(
        _read_prediction_stream(ctx), run
    ),
    "answers": lambda ctx, run: AnswerMatches(ctx.warehouse).follow(
        _chats(ctx), _read_prediction_stream(ctx), run
    ),
    "chat-stats": lambda ctx, run: stream_daily_stats(
        _read_log_stream(ctx), ctx.chat_stats, run
    ),
    "miss-rate": lambda ctx, run: MissRateWindows(ctx.warehouse).follow(
        _read_log_stream(ctx), run
    ),
    "sessions": lambda ctx, run: UserSessions(ctx.warehouse).follow(
        _read_log_stream(ctx), run
    ),
    "workbooks": lambda ctx, run: WorkbookIngest(ctx.warehouse).follow(
        ctx.needed("workbooks"), run, ctx.args.files_per_batch
    ),
}
# State tables for each stream, partitioned by micro-batch.
BATCHED_TABLES: dict[str, Callable[[Invocation], Sequence[BatchTable | KeyedTable]]] = {
    "both-exports": lambda ctx: [
        TwoStreamLogLoader(ctx.warehouse, ctx.args.log_table).chats
    ],
    "fallback-stats": lambda ctx: [
        get_counted_ids_table(ctx.fallback_stats, ctx.warehouse)
    ],
    "latest-predictions": lambda ctx: [LatestPredictions(ctx.warehouse).table],
    "answers": lambda ctx: AnswerMatches(ctx.warehouse).tables,
    "miss-rate": lambda ctx: [MissRateWindows(ctx.warehouse).table],
    "sessions": lambda ctx: [UserSessions(ctx.warehouse).table],
    "workbooks": lambda ctx: WorkbookIngest(ctx.warehouse).tables,
}


@COMMANDS.declare(
    option("name", choices=list(STREAMS)),
    option("--chats", help="the folder of the chat export"),
    option("--predictions", help="the folder in which predictions arrive"),
    option("--rows", help="the folder in which finished log rows arrive"),
    option("--workbooks", help="the folder in which spreadsheets arrive"),
    option("--format", choices=list(READ_OPTIONS), default="parquet"),
    option(
        "--chat-schema", default=schemas.CHAT_EXPORT_SCHEMA, help="default: %(default)s"
    ),
    option(
        "--prediction-schema",
        default=schemas.PREDICTION_EXPORT_SCHEMA,
        help="default: %(default)s",
    ),
    option("--files-per-batch", type=int, default=1000),
    option(
        "--interval",
        help="such as '5 minutes'; without it, stop once all files are done",
    ),
)
def stream(ctx: Invocation):
    """Stream incoming files into a table, resuming from the last checkpoint."""
    checkpoint_dir = ctx.warehouse.folder / "progress" / ctx.args.name
    query = STREAMS[ctx.args.name](
        ctx, StreamRun(str(checkpoint_dir), ctx.args.interval)
    )
    query.awaitTermination()
    return {"stream": ctx.args.name, "progress_folder": checkpoint_dir}


@COMMANDS.declare(option("name", choices=list(BATCHED_TABLES)))
def compact(ctx: Invocation):
    """Compact each of a stream's state tables into a single batch. Stop the stream first."""
    tables = BATCHED_TABLES[ctx.args.name](ctx)
    return {"folded_batches": max(table.compact() for table in tables)}


@COMMANDS.declare()
def compact_log(ctx: Invocation):
    """Compact small files left by streaming in the log's date partitions. Stop writers first."""
    return {"compacted_days": ctx.store.log.compact()}


def _chats(ctx: Invocation, *, by_path: bool = False) -> DataFrame:
    return _export(ctx, "chats", ctx.args.chat_schema, by_path)


def _read_prediction_stream(ctx: Invocation, *, by_path: bool = False) -> DataFrame:
    return _export(ctx, "predictions", ctx.args.prediction_schema, by_path)


def _export(ctx: Invocation, path_option: str, schema: str, by_path: bool) -> DataFrame:
    """Read an export as a stream.

    Files read with `by_path` lack the delivery metadata columns that the default schemas start
    with, so that prefix is removed from the read schema.
    """
    read_schema = (
        schema.removeprefix(f"{schemas.DELIVERY_FIELDS}, ") if by_path else schema
    )
    return _read_input_stream(
        ctx, path_option, read_schema, partial(stream_export, by_path=by_path)
    )


def _read_log_stream(ctx: Invocation) -> DataFrame:
    return _read_input_stream(ctx, "rows", LOG_ROW_SCHEMA, stream_folder)


def _read_input_stream(
    ctx: Invocation, path_option: str, schema: str, reader: Callable
) -> DataFrame:
    input_dir = ctx.needed(path_option)
    return reader(
        ctx.spark, input_dir, schema, ctx.args.files_per_batch, ctx.args.format
    )
