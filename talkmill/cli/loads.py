"""Commands for loading and repairing the log."""

from talkmill.cli.invocation import EXPORTS, ID_TYPE, Commands, Invocation, option
from talkmill.plans import log_catch_up, log_repair, stats_load
from talkmill.plans.chain import exports_to_charts
from talkmill.plans.log_batch import ChatScope, LoadOptions
from talkmill.plans.log_load import load_log
from talkmill.plans.log_upsert import upsert_log
from talkmill.plans.workbook_load import load_workbook_folder
from talkmill.sources import workbooks
from talkmill.tables.checkpoint import get_max_cutoff
from talkmill.tables.log import SchemaPolicy
from talkmill.tables.store import LogStore

COMMANDS = Commands()

_LOAD_OPTIONS = (
    option("--chat-scope", type=ChatScope, choices=ChatScope, default=ChatScope.NEW),
    option(
        "--schema-policy",
        type=SchemaPolicy,
        choices=SchemaPolicy,
        default=SchemaPolicy.EVOLVE,
    ),
    option(
        "--keep-export-date", action="store_true", help="store export_date in the log"
    ),
)
_LOAD_ID = option(
    "--load-id", help="the scheduler's run id; a retry passes the same one"
)
_WORKBOOK_FOLDER = option(
    "folder", help="a folder with the subfolders chat and predict"
)
_TARGET = option("--target", required=True, help="the table that takes the copy")


@COMMANDS.declare(*EXPORTS, *_LOAD_OPTIONS)
def run(ctx: Invocation):
    """Run the daily pipeline: load the log, update the daily tables and compute chart data."""
    exports = (ctx.chats, ctx.predictions)
    tables = (ctx.chat_stats, ctx.fallback_stats)
    return exports_to_charts(*exports, ctx.store, *tables, _load_options(ctx))


@COMMANDS.declare(*EXPORTS, *_LOAD_OPTIONS, _LOAD_ID)
def load(ctx: Invocation):
    """Append predictions that are newer than the checkpoint and not already in the log."""
    options = _load_options(ctx)
    return load_log(ctx.chats, ctx.predictions, ctx.store, options, ctx.args.load_id)


@COMMANDS.declare(
    option(
        "table", help="as [CATALOG.]NAMESPACE.TABLE; if missing, it gets --table-format"
    ),
    *EXPORTS,
    *_LOAD_OPTIONS,
    _LOAD_ID,
)
def load_into(ctx: Invocation):
    """Run the incremental load directly into the given table, preserving its format and layout."""
    args = ctx.args
    checkpoint_dir = args.checkpoint or str(
        ctx.warehouse.folder / "checkpoints" / args.table
    )
    store = LogStore.of_table(ctx.spark, args.table, checkpoint_dir, args.table_format)
    return load_log(ctx.chats, ctx.predictions, store, _load_options(ctx), args.load_id)


@COMMANDS.declare(
    _WORKBOOK_FOLDER,
    option(
        "--extra-columns",
        action="store_true",
        help="also load columns of unknown names",
    ),
    ID_TYPE,
    *_LOAD_OPTIONS,
)
def load_workbooks(ctx: Invocation):
    """Load the log from a folder of spreadsheets."""
    return load_workbook_folder(
        ctx.args.folder,
        ctx.store,
        ctx.unusable_workbooks,
        _load_options(ctx),
        extra_columns=ctx.args.extra_columns,
        id_type=ctx.args.id_type,
    )


@COMMANDS.declare(_WORKBOOK_FOLDER)
def check_workbooks(ctx: Invocation):
    """Report whether each spreadsheet is readable, complete, non-empty and not a duplicate."""
    files = workbooks.read_workbook_files(ctx.spark, ctx.args.folder)
    return workbooks.validate_files(files, ctx.unusable_workbooks).orderBy("file_id")


@COMMANDS.declare(*EXPORTS, *_LOAD_OPTIONS)
def catch_up(ctx: Invocation):
    """Run the load once for each export date that hasn't been loaded yet."""
    log_catch_up.catch_up(ctx.chats, ctx.predictions, ctx.store, _load_options(ctx))
    return log_catch_up.daily_run_report(ctx.store)


@COMMANDS.declare(*EXPORTS, _LOAD_ID)
def upsert(ctx: Invocation):
    """Upsert predictions into the log and refresh statistics for the affected dates."""
    report = upsert_log(ctx.chats, ctx.predictions, ctx.store, ctx.args.load_id)
    tables = ctx.chat_stats, ctx.fallback_stats
    stats_load.refresh_new_loads(tables, ctx.store.log, ctx.store.history)
    return report


@COMMANDS.declare(
    option("log", help="the Parquet file or folder of the existing log"),
    option(
        "--from-catalog",
        action="store_true",
        help="it is a table of any format instead",
    ),
    option(
        "--checkpoint-files",
        help="its JSON checkpoint file, or a folder of saved versions",
    ),
)
def adopt(ctx: Invocation):
    """Initialise the log by copying an existing one, and resume from that log's checkpoint."""
    reader = ctx.spark.read.table if ctx.args.from_catalog else ctx.spark.read.parquet
    cutoff = None
    if ctx.args.checkpoint_files:
        checkpoint_versions = ctx.spark.read.text(
            ctx.args.checkpoint_files, wholetext=True
        )
        cutoff = get_max_cutoff(checkpoint_versions.toDF("json_text"))
    ctx.store.adopt(reader(ctx.args.log), cutoff)
    return {"rows": ctx.log.count(), "cutoff": ctx.cutoff}


@COMMANDS.declare(
    option("defect", choices=["duplicates", "times", "chats"]), _TARGET, *EXPORTS
)
def repair(ctx: Invocation):
    """Copy the log with duplicates removed, timestamps repaired or chat columns backfilled."""
    target = ctx.warehouse, ctx.args.target
    match ctx.args.defect:
        case "duplicates":
            return log_repair.remove_duplicates(ctx.log, *target).counts
        case "times":
            return log_repair.repair_times(ctx.log, *target).counts
        case "chats":
            return log_repair.backfill_chat_columns(ctx.log, ctx.chats, *target).counts


@COMMANDS.declare(_TARGET)
def partition_by_day(ctx: Invocation):
    """Write a copy of the log partitioned by date."""
    table = log_repair.partition_by_day(ctx.log, ctx.warehouse, ctx.args.target)
    return {"table": table.name, "folders": len(table.partitions())}


def _load_options(ctx: Invocation) -> LoadOptions:
    return LoadOptions(
        ctx.args.chat_scope, ctx.args.schema_policy, ctx.args.keep_export_date
    )
