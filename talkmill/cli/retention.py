"""Data retention commands: log archival and user data erasure."""

from datetime import date

from talkmill.cli.invocation import Commands, Invocation, option
from talkmill.plans import erasure, log_archive
from talkmill.tables.warehouse import Warehouse

COMMANDS = Commands()


@COMMANDS.declare(
    option(
        "--keep-from",
        required=True,
        type=date.fromisoformat,
        help="the first day to keep",
    ),
    option("--archive-table", help="default: the log's name with the suffix _archive"),
    option("--archive-folder", help="a folder for the archive, if not the warehouse"),
)
def archive(ctx: Invocation):
    """Move old log rows to an archive table; loads and statistics still account for them."""
    args = ctx.args
    archive_dir = args.archive_folder or args.warehouse
    store = ctx.store
    archive_warehouse = Warehouse(
        ctx.spark, args.namespace, archive_dir, args.table_format
    )
    table_name = args.archive_table or f"{args.log_table}_archive"
    return log_archive.archive_old_days(
        store, args.keep_from, archive_warehouse, table_name
    )


@COMMANDS.declare(
    option("users", help="a file or folder that lists the users"),
    option(
        "--format",
        choices=["text", "parquet"],
        default="text",
        help="text has one id per line, parquet a column sender_id",
    ),
)
def erase_users(ctx: Invocation):
    """Erase the listed users and their messages from the log, archive and daily user sets."""
    raw_users = ctx.spark.read.load(ctx.args.users, ctx.args.format)
    users = raw_users.toDF("sender_id") if ctx.args.format == "text" else raw_users
    return erasure.erase_users(users, ctx.store, ctx.chat_stats)
