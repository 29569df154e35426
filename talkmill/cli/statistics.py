"""Commands for maintaining the daily statistics tables."""

from talkmill.audits.log import quarantine_rejected_rows
from talkmill.cli.invocation import RUN_DATE, Commands, Invocation, option
from talkmill.operators.days import collect_distinct_days
from talkmill.plans import dashboard, stats_load
from talkmill.tables.batches import BatchTable

COMMANDS = Commands()


@COMMANDS.declare(
    option(
        "--strict",
        action="store_true",
        help="fail on malformed times and over-long intents",
    ),
    option(
        "--bucketed",
        action="store_true",
        help="bucket a new fallback table by intent group",
    ),
)
def stats(ctx: Invocation):
    """Load both daily tables from the full log, and show their sizes and first rows."""
    if ctx.args.strict:
        quarantine = BatchTable(ctx.warehouse, "rejected_log_rows")
        quarantine_rejected_rows(ctx.log_history, quarantine, strict=True)
    table_names = (ctx.args.chat_table, ctx.args.fallback_table)
    bucketed = ctx.args.bucketed
    tables = stats_load.load_statistics(
        ctx.log_history, ctx.warehouse, *table_names, bucketed=bucketed
    )
    return dashboard.preview_tables(*tables)


@COMMANDS.declare(RUN_DATE)
def nightly(ctx: Invocation):
    """Overwrite the previous day's statistics in both daily tables."""
    log = ctx.log_history
    run_history = ctx.store.history
    return {
        table.name: stats_load.refresh_yesterday(table, log, run_history, ctx.run_date)
        for table in (ctx.chat_stats, ctx.fallback_stats)
    }


@COMMANDS.declare(RUN_DATE)
def backfill(ctx: Invocation):
    """Backfill dates not covered by a successful nightly run."""
    runs = ctx.store.history.read()
    return {
        table.name: collect_distinct_days(
            stats_load.backfill_missed_days(table, ctx.log_history, runs, ctx.run_date)
        )
        for table in (ctx.chat_stats, ctx.fallback_stats)
    }


@COMMANDS.declare(
    option("lines", help="a text file, or a folder of them"),
    option("--batch-id", required=True, help="a batch of this name is added only once"),
)
def load_lines(ctx: Invocation):
    """Parse counts from query console output and add them to the daily fallback table."""
    lines = ctx.spark.read.text(ctx.args.lines).toDF("line_text")
    quarantine = BatchTable(ctx.warehouse, "rejected_lines")
    return stats_load.load_console_lines(
        lines, ctx.fallback_stats, quarantine, ctx.args.batch_id
    )
