"""Shared CLI support: command registration, common options and access to configured tables."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from talkmill import schemas
from talkmill.plans.workbook_load import read_workbook_export
from talkmill.sources.exports import READ_OPTIONS, discover_schema, read_export
from talkmill.tables.batches import BatchTable
from talkmill.tables.stats import ChatStats, FallbackStats
from talkmill.tables.store import LogStore
from talkmill.tables.warehouse import Warehouse

Option = Callable[[argparse.ArgumentParser], object]


def option(*names: str, **kwargs) -> Option:
    """Define a reusable CLI option. Accepts the same arguments as ``add_argument``."""
    return lambda parser: parser.add_argument(*names, **kwargs)


ID_TYPE = option(
    "--id-type", choices=schemas.ID_TYPES, default="bigint", help="in spreadsheets"
)
EXPORTS = (
    option("--chats", help="the file or folder of the chat export"),
    option("--predictions", help="the file or folder of the prediction export"),
    option("--format", choices=[*READ_OPTIONS, "xlsx"], default="parquet"),
    option("--chat-schema", default=schemas.CHAT_FIELDS, help="default: %(default)s"),
    option(
        "--prediction-schema",
        default=schemas.PREDICTION_FIELDS,
        help="default: %(default)s",
    ),
    option(
        "--discover-schema",
        action="store_true",
        help="take all columns that the files have",
    ),
    ID_TYPE,
)
RUN_DATE = option(
    "--run-date", type=date.fromisoformat, help="yyyy-MM-dd; default: today"
)


class Commands:
    """A command registry. Each handler's name and docstring become its command name and help."""

    def __init__(self):
        self._declared: list[tuple[Callable, tuple[Option, ...]]] = []

    def declare(self, *options: Option) -> Callable:
        def register(handler: Callable) -> Callable:
            self._declared.append((handler, options))
            return handler

        return register

    def add_to(self, subparsers) -> None:
        for handler, options in self._declared:
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for add_option in options:
                add_option(parser)


@dataclass
class Invocation:
    """A command's execution context: parsed arguments and lazily opened tables and exports."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        args = self.args
        return Warehouse(self.spark, args.namespace, args.warehouse, args.table_format)

    @cached_property
    def store(self) -> LogStore:
        return LogStore.open(self.warehouse, self.args.log_table, self.args.checkpoint)

    @cached_property
    def chat_stats(self) -> ChatStats:
        return ChatStats(self.warehouse, self.args.chat_table)

    @cached_property
    def fallback_stats(self) -> FallbackStats:
        return FallbackStats(self.warehouse, self.args.fallback_table)

    @cached_property
    def unusable_workbooks(self) -> BatchTable:
        return BatchTable(self.warehouse, "unusable_workbooks")

    @cached_property
    def chats(self) -> DataFrame:
        return self._export("chats", schemas.CHAT_LAYOUT, self.args.chat_schema)

    @cached_property
    def predictions(self) -> DataFrame:
        return self._export(
            "predictions", schemas.PREDICTION_LAYOUT, self.args.prediction_schema
        )

    @property
    def log(self) -> DataFrame:
        return self.store.log.read()

    @property
    def log_by_day(self) -> DataFrame:
        return self.store.log.read_by_day()

    @property
    def log_history(self) -> DataFrame:
        return self.store.log.read_history()

    @property
    def cutoff(self) -> str | None:
        return self.store.checkpoint.read()

    @property
    def run_date(self) -> date:
        return self.args.run_date or date.today()

    def needed(self, name: str) -> str:
        """Return the value of an option required for this invocation, or exit if it is missing."""
        value = getattr(self.args, name)
        if value is None:
            raise SystemExit(f"talkmill {self.args.command}: --{name} is required")
        return value

    def _export(
        self, path_option: str, layout: schemas.ExportLayout, schema: str
    ) -> DataFrame:
        path = self.needed(path_option)
        if self.args.format == "xlsx":
            layout = layout.with_ids(self.args.id_type)
            return read_workbook_export(
                self.spark, path, layout, self.unusable_workbooks
            )
        if self.args.discover_schema:
            schema = discover_schema(self.spark, path, schema, self.args.format)
        quarantine = BatchTable(self.warehouse, "unfit_records")
        return read_export(self.spark, path, schema, self.args.format, quarantine)
