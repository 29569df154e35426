"""Tests for CLI commands, run in sequence against one warehouse as a scheduler would."""

import json
import uuid
from datetime import date

import pytest

from talkmill import schemas
from talkmill.cli import build_parser, main
from talkmill.cli.invocation import Invocation
from talkmill.cli.reports import REPORTS
from talkmill.cli.streams import BATCHED_TABLES, STREAMS
from talkmill.plans import expected_sql
from tests.support.comparing import assert_matches_sql, assert_rows
from tests.support.odd_tables import CHECKPOINTS, CUTOFF
from tests.support.workbooks import make_edge_case_workbook_files, write_files


class CliRunner:
    """Runs CLI commands against an isolated warehouse."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.namespace = f"cli_{uuid.uuid4().hex}"

    def arguments(self, *arguments) -> list[str]:
        warehouse_args = [
            "--warehouse",
            self.folder / "warehouse",
            "--namespace",
            self.namespace,
        ]
        return [str(argument) for argument in (*warehouse_args, *arguments)]

    def __call__(self, *arguments):
        args = build_parser().parse_args(self.arguments(*arguments))
        return args.run(Invocation(self.spark, args))


def build_export_args(data_dir: str) -> list[str]:
    chats_path = f"{data_dir}/chat_logs.parquet"
    predictions_path = f"{data_dir}/bot_predictions.parquet"
    return ["--chats", chats_path, "--predictions", predictions_path]


@pytest.fixture
def shell(spark, tmp_path) -> CliRunner:
    return CliRunner(spark, tmp_path)


@pytest.fixture(scope="module")
def filled(spark, odd_dir, tmp_path_factory) -> CliRunner:
    """A shared warehouse with the log and both daily tables. Tests only add table copies to it."""
    runner = CliRunner(spark, tmp_path_factory.mktemp("filled"))
    runner("adopt", f"{odd_dir}/processed_logs.parquet")
    runner("stats")
    return runner


def test_pipeline_resumes_from_adopted_log(spark, shell, odd_dir, capsys):
    checkpoint_dir = shell.folder / "versions"
    checkpoint_dir.mkdir()
    for version, text in enumerate(CHECKPOINTS):
        (checkpoint_dir / f"{version}.json").write_text(text)
    source_table = f"parquet.`{odd_dir}/processed_logs.parquet`"
    main(
        shell.arguments(
            "adopt",
            source_table,
            "--from-catalog",
            "--checkpoint-files",
            checkpoint_dir,
        )
    )
    assert json.loads(capsys.readouterr().out)["cutoff"] == CUTOFF.isoformat()

    charts_dir = shell.folder / "charts"
    main(
        shell.arguments(
            "--chat-table",
            "chats",
            "--output",
            charts_dir,
            "run",
            *build_export_args(odd_dir),
        )
    )
    assert_matches_sql(
        spark.read.parquet(str(charts_dir)), expected_sql.CHARTS_AFTER_LOAD, odd_dir
    )
    assert not spark.table(f"{shell.namespace}.chats").isEmpty()


def test_nightly_task_and_backfill_cover_all_days(shell, odd_dir):
    shell("adopt", f"{odd_dir}/processed_logs.parquet")
    assert set(shell("nightly", "--run-date", "2024-04-29").values()) == {
        date(2024, 4, 28)
    }
    assert not any(date(2024, 4, 28) in days for days in shell("backfill").values())
    assert_rows(
        shell("report", "reconciliation").select("verdict").distinct(), [("ok",)]
    )


def test_upsert_keeps_daily_tables_consistent(shell, odd_dir):
    assert shell("load", *build_export_args(odd_dir)).written_rows
    shell("stats")
    assert shell("upsert", *build_export_args(odd_dir)).already_stored
    assert_rows(
        shell("report", "reconciliation").select("verdict").distinct(), [("ok",)]
    )


def test_loads_workbooks_csv_files_and_console_lines(shell):
    input_dir = write_files(shell.folder / "in", make_edge_case_workbook_files())
    assert shell("check-workbooks", input_dir).count() == len(
        make_edge_case_workbook_files()
    )
    assert shell("load-workbooks", input_dir).written_rows == 4

    # These records are synthetic.
    chats_path, predictions_path, lines_path = (
        shell.folder / name for name in ("c.csv", "p.csv", "lines.txt")
    )
    chats_path.write_text("id,sender_id,created_time,channel,message_text\n")
    predictions_path.write_text(
        "id,id_chatlog,intent_name,created_time\n99,1,pay,08/05/2024 09.00.00\n"
    )
    schema = "id bigint, id_chatlog bigint, intent_name string, created_time string"
    source_args = (
        "--format",
        "csv",
        "--chats",
        chats_path,
        "--predictions",
        predictions_path,
    )
    assert shell("load", *source_args, "--prediction-schema", schema).written_rows == 1

    lines_path.write_text('"2024-01-01","pay","4","0"\n')
    shell("load-lines", lines_path, "--batch-id", "capture")
    assert_rows(shell("report", "fallback-stats"), [(date(2024, 1, 1), "pay", 4, 0)])


def test_loads_individual_workbooks_with_all_columns(shell):
    chats_path = shell.folder / "chats.xlsx"
    predictions_path = shell.folder / "predictions.xlsx"
    for path, file in zip(
        (chats_path, predictions_path), make_edge_case_workbook_files()
    ):
        path.write_bytes(file[-1])
    shell(
        "load",
        "--format",
        "xlsx",
        "--chats",
        chats_path,
        "--predictions",
        predictions_path,
    )
    devices_df = shell("sql", "SELECT id, device FROM {log}")
    assert_rows(devices_df, [(10, "phone"), (11, None), (12, None)])


def test_stream_resumes_from_checkpoint(spark, shell, odd_dir):
    input_df = spark.read.parquet(f"{odd_dir}/bot_predictions.parquet").filter(
        "id = 1000"
    )
    for _ in range(3):
        input_df.write.parquet(str(shell.folder / "in"), mode="append")
        shell("stream", "latest-predictions", "--predictions", shell.folder / "in")
    assert shell("compact", "latest-predictions") == {"folded_batches": 2}
    latest_df = spark.table(f"{shell.namespace}.latest_predictions")
    assert_rows(latest_df.select("id", "rows_seen"), [(1000, 3 * input_df.count())])


@pytest.mark.parametrize("name", STREAMS)
def test_stream_without_new_files_writes_nothing(shell, odd_dir, name):
    input_dir = shell.folder / "in"
    input_dir.mkdir()
    chats_path = f"{odd_dir}/chat_logs.parquet" if name == "log" else input_dir
    source_args = (
        "--predictions",
        input_dir,
        "--rows",
        input_dir,
        "--workbooks",
        input_dir,
    )
    assert shell("stream", name, "--chats", chats_path, *source_args)["stream"] == name
    if name in BATCHED_TABLES:
        assert shell("compact", name) == {"folded_batches": 0}
    assert not list(shell.folder.rglob("*.parquet"))


def test_catch_up_and_train_succeed_on_empty_input(shell, empty_dir):
    shell("adopt", f"{empty_dir}/processed_logs.parquet")
    assert shell("catch-up", *build_export_args(empty_dir)).isEmpty()
    assert shell("train", "intent")["model_path"] is None


def test_erasure_and_archiving_keep_daily_tables_consistent(shell, odd_dir):
    row_count = shell("adopt", f"{odd_dir}/processed_logs.parquet")["rows"]
    shell("stats")
    (shell.folder / "users.txt").write_text("guest\n")
    assert shell("erase-users", shell.folder / "users.txt").erased_rows
    report = shell(
        "archive",
        "--keep-from",
        "2024-04-22",
        "--archive-folder",
        shell.folder / "cold",
    )
    assert report.moved_rows and report.moved_rows + report.kept_rows == row_count
    assert_rows(
        shell("report", "reconciliation").select("verdict").distinct(), [("ok",)]
    )


def test_load_into_writes_directly_to_named_table(spark, shell, odd_dir):
    table = f"spark_catalog.{shell.namespace}_own.logs"
    shell("--table-format", "orc", "load-into", table, *build_export_args(odd_dir))
    loaded_df = spark.table(table).select(
        *schemas.parse_field_types(schemas.LOG_SCHEMA)
    )
    assert_matches_sql(loaded_df, expected_sql.FIRST_LOAD_ROWS, odd_dir)


def test_writes_deduplicated_and_partitioned_copies(filled):
    assert filled("repair", "duplicates", "--target", "unique_logs")["removed_rows"] > 0
    assert filled("partition-by-day", "--target", "logs_by_day")["folders"] > 1


def test_sql_binds_day_parameter(filled, odd_dir):
    statement = (
        "SELECT DISTINCT sender_id FROM {log} WHERE log_date = :day AND sender_id != ''"
    )
    users_df = filled("sql", statement, "--day", "2024-04-28")
    assert_matches_sql(users_df, expected_sql.USERS_OF_ONE_DAY, odd_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_resolves_against_stored_tables(filled, odd_dir, name):
    assert filled(
        "report", name, "--run-date", "2024-04-29", *build_export_args(odd_dir)
    ).columns


def test_missing_source_error_names_required_option(shell):
    with pytest.raises(SystemExit, match="--chats is required"):
        shell("load")
