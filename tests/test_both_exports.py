"""Tests that streaming both exports without an order column matches the initial batch load."""

import os
from itertools import pairwise

import pytest

from talkmill import schemas
from talkmill.plans.expected_sql import FIRST_LOAD_ROWS
from talkmill.streaming.both_exports import TwoStreamLogLoader
from talkmill.streaming.runner import StreamRun, stream_export
from talkmill.tables.log import LogTable
from talkmill.tables.rewrites import RewritableTable
from tests.support.comparing import assert_matches_sql, table_rows
from tests.support.frames import write_table
from tests.support.watching import list_data_files, stopped_at

FIELDS = {
    "chat_logs": schemas.CHAT_FIELDS,
    "bot_predictions": schemas.PREDICTION_FIELDS,
}


class ExportFeeder:
    """Writes each export as three files and streams them two per micro-batch."""

    def __init__(self, warehouse, folder, data_dir):
        self.warehouse = warehouse
        self.folder = folder
        self.data_dir = data_dir
        for export in FIELDS:
            (folder / export).mkdir()

    def deliver(self, export: str) -> None:
        rows = sorted(table_rows(self.data_dir, export), key=lambda row: row["src_ord"])
        bounds = pairwise(len(rows) * i // 3 for i in range(4))
        # The first two files have reversed modification times, to check that path order is used.
        for name, mtime, (start, end) in zip("abc", (2000, 1000, 3000), bounds):
            file = self.folder / export / f"{name}.parquet"
            write_table(file, rows[start:end], FIELDS[export])
            os.utime(file, (mtime, mtime))

    def run(self) -> LogTable:
        streams = (
            stream_export(
                self.warehouse.spark, str(self.folder / export), fields, 2, by_path=True
            )
            for export, fields in FIELDS.items()
        )
        job = TwoStreamLogLoader(self.warehouse)
        job.follow(
            *streams, StreamRun(str(self.folder / "progress"))
        ).awaitTermination()
        return job.log


@pytest.fixture
def arrivals(warehouse, tmp_path, odd_dir) -> ExportFeeder:
    return ExportFeeder(warehouse, tmp_path, odd_dir)


def test_chats_can_arrive_first_and_idle_run_writes_nothing(
    arrivals, warehouse, odd_dir
):
    arrivals.deliver("chat_logs")
    assert not arrivals.run().exists()
    arrivals.deliver("bot_predictions")
    assert_matches_sql(arrivals.run().read(), FIRST_LOAD_ROWS, odd_dir)
    files = list_data_files(warehouse.folder)
    arrivals.run()
    assert list_data_files(warehouse.folder) == files


def test_unmatched_predictions_are_written_then_enriched_across_restart(
    arrivals, odd_dir
):
    arrivals.deliver("bot_predictions")
    unmatched_df = arrivals.run().read()
    assert (
        unmatched_df.count()
        == unmatched_df.filter("coalesce(sender_id, channel) IS NULL").count()
        > 0
    )
    arrivals.deliver("chat_logs")
    with stopped_at(RewritableTable, "_point_at", 2):
        arrivals.run()
    assert_matches_sql(arrivals.run().read(), FIRST_LOAD_ROWS, odd_dir)


def test_replaying_fully_written_batch_creates_no_duplicates(arrivals, odd_dir):
    for export in FIELDS:
        arrivals.deliver(export)
    arrivals.run()
    for commit_file in ("1", ".1.crc"):
        (arrivals.folder / "progress" / "commits" / commit_file).unlink()
    assert_matches_sql(arrivals.run().read(), FIRST_LOAD_ROWS, odd_dir)
