"""Command-line interface for scheduled jobs: ``talkmill --warehouse FOLDER COMMAND ...``.

Cluster, catalog and credential settings come from the Spark session, so configure them with
``spark-submit`` or ``spark-defaults.conf``. A failed job raises and exits with status 1.
"""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, is_dataclass

from pyspark.sql import DataFrame, SparkSession

from talkmill.cli import loads, reports, retention, statistics, streams
from talkmill.cli.invocation import Invocation
from talkmill.tables.log import LOG_TABLE
from talkmill.tables.stats import CHAT_STATS, FALLBACK_STATS


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="talkmill",
        description="Load, summarise and analyse a conversation assistant's logs.",
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )
    parser.add_argument(
        "--namespace", default="talkmill", help="as NAME or CATALOG.NAME"
    )
    parser.add_argument("--table-format", default="parquet", help="that of new tables")
    parser.add_argument("--log-table", default=LOG_TABLE)
    parser.add_argument("--chat-table", default=CHAT_STATS)
    parser.add_argument("--fallback-table", default=FALLBACK_STATS)
    parser.add_argument(
        "--checkpoint", help="the checkpoint folder, if not in the warehouse"
    )
    parser.add_argument(
        "--output", help="write a resulting table to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="else print this many of its rows"
    )
    parser.set_defaults(discover_schema=False)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (loads, statistics, retention, reports, streams):
        module.COMMANDS.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("talkmill").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"talkmill {args.command}").getOrCreate()
    result = args.run(Invocation(spark, args))
    if not isinstance(result, DataFrame):
        print(
            json.dumps(asdict(result) if is_dataclass(result) else result, default=str)
        )
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)
