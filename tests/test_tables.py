"""Tests for scratch storage, checkpoints, run history and table types, using synthetic rows."""

from datetime import date
from types import SimpleNamespace

import pytest

from talkmill import runtime
from talkmill.paths import ScratchFolder, SharedPath
from talkmill.schemas import SchemaError
from talkmill.sources.dataset import Dataset
from talkmill.tables.batches import BatchTable, KeyedTable
from talkmill.tables.checkpoint import get_max_cutoff
from talkmill.tables.daily import DailyTable
from talkmill.tables.log import LogTable, SchemaChange, SchemaPolicy
from talkmill.tables.rewrites import RewritableTable
from talkmill.tables.warehouse import Warehouse
from tests.support.comparing import assert_rows
from tests.support.frames import make_df, make_log
from tests.support.odd_tables import CUTOFF
from tests.support.watching import list_data_files, local, stopped_at

MAY_1, MAY_2 = date(2024, 5, 1), date(2024, 5, 2)


def reopen_in_new_catalog(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse in a new namespace to simulate a later session with no persistent metastore."""
    return Warehouse(
        warehouse.spark, f"{warehouse.namespace}_later", str(warehouse.folder)
    )


def counts(*rows: tuple):
    return make_df(rows, "log_date date, key string, total bigint")


@pytest.fixture
def daily(warehouse) -> DailyTable:
    return DailyTable(warehouse, "daily", {"key": "varchar(5)"}, ["total"])


@pytest.fixture
def log(warehouse) -> LogTable:
    df = make_df([(1, "ann", "web")], "id bigint, sender_id string, channel string")
    return LogTable(warehouse).fill_from(df)


def test_materialized_writes_to_shared_folder_and_cleans_up(spark):
    with runtime.materialized(spark.range(3)) as df:
        files = [SharedPath(spark, file).absolute() for file in df.inputFiles()]
        assert all(
            str(file).startswith(str(runtime.get_shared_folder(spark)))
            for file in files
        )
        assert df.count() == 3
    assert not any(file.exists() for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ScratchFolder(SharedPath(spark, str(tmp_path)))


def test_replace_days_preserves_session_config(spark, daily):
    conf_before = spark.conf.getAll
    daily.replace_days(counts((MAY_1, "a", 1)), "first")
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("name", ["a; DROP TABLE b", "../elsewhere", ""])
def test_unsafe_table_names_and_batch_ids_are_rejected(warehouse, name):
    with pytest.raises(ValueError, match="must match"):
        BatchTable(warehouse, name)
    with pytest.raises(ValueError, match="must match"):
        BatchTable(warehouse, "rows").write(counts(), name)


def test_checkpoint_never_moves_backwards(store):
    assert store.checkpoint.read() is None
    for cutoff in (
        "2024-05-01T10:00:00",
        "2024-05-02T09:00:00.75",
        "2024-04-01T00:00:00",
    ):
        store.checkpoint.save(cutoff)
    assert store.checkpoint.read() == "2024-05-02T09:00:00"


def test_interrupted_save_preserves_previous_checkpoint(store):
    store.checkpoint.save("2024-05-01T10:00:00")
    with stopped_at(SharedPath, "move_to"):
        store.checkpoint.save("2024-05-02T10:00:00")
    assert store.checkpoint.read() == "2024-05-01T10:00:00"
    store.checkpoint.save("2024-05-02T10:00:00")
    assert store.checkpoint.read() == "2024-05-02T10:00:00"


def test_corrupt_checkpoint_versions_are_ignored(spark, odd_dir, empty_dir):
    assert Dataset(spark, odd_dir).cutoff() == CUTOFF.isoformat()
    assert Dataset(spark, empty_dir).cutoff() is None


@pytest.mark.parametrize("trailer", [",{}", "] and more", ',"x"]', "}"])
def test_checkpoint_json_with_trailing_content_is_ignored(trailer):
    json_template = '{"last_processed_timestamp": "%s-01-01T00:00:00"}'
    versions = make_df(
        [(json_template % 2024 + "\n",), (json_template % 2030 + trailer,)],
        "json_text string",
    )
    assert get_max_cutoff(versions) == "2024-01-01T00:00:00"


def test_history_records_attempt_numbers_and_outcomes(store):
    with pytest.raises(OSError), store.history.attempt("task", "night-1"):
        raise OSError("disk full")
    with store.history.attempt("task", "night-1") as metrics:
        metrics["rows"] = 3
    assert_rows(
        store.history.read().select(
            "attempt_no", "run_state", "error_message", "figures.rows"
        ),
        [(1, "FAILED", "OSError: disk full", None), (2, "SUCCESS", None, "3")],
    )


def test_write_overwrites_batch_with_same_id(warehouse):
    table = BatchTable(warehouse, "rows")
    for batch_id, value in [("a", 1), ("b", 2), ("b", 3)]:
        table.write(make_df([(value,)], "value int"), batch_id)
    assert_rows(table.read(), [(1,), (3,)])
    assert_rows(table.read_without("b"), [(1,)])


def test_compaction_preserves_rows_and_allows_replay_of_last_batch(warehouse):
    schema = "key string, total bigint"
    merge_exprs = {"total": "sum(total)"}
    table = KeyedTable(warehouse, "sums", schema, merge_exprs, keep="total != 0")
    batches = [[("a", 1), ("b", 2)], [("a", -1), ("b", 5)], [("b", 1), ("c", 4)]]
    for index, rows in enumerate(batches):
        table.upsert(make_df(rows, schema), f"series-{index}")
    assert table.compact() == 2
    table.upsert(make_df(batches[-1], schema), "series-2")
    assert table.changes.read().count() == 3
    assert_rows(
        warehouse.spark.table(f"{warehouse.namespace}.sums"), [("b", 8), ("c", 4)]
    )


@pytest.mark.parametrize("move_no", [1, 2, 4, 6])
def test_interrupted_compaction_recovers_without_data_loss(warehouse, move_no):
    table = BatchTable(warehouse, "rows", "value int")
    for index in range(4):
        table.write(make_df([(index,)], "value int"), f"series-{index}")
    with stopped_at(SharedPath, "move_to", move_no):
        table.compact()
    reopened_table = BatchTable(reopen_in_new_catalog(warehouse), "rows", "value int")
    assert_rows(reopened_table.read(), zip(range(4)))
    reopened_table.compact()
    assert_rows(reopened_table.read(), zip(range(4)))
    assert reopened_table.table.partitions() == ["series-0", "series-3"]


def test_daily_counts_accumulate_once_per_batch(daily):
    daily.add(counts((MAY_1, "a", 1), (None, "a", 9)), "first")
    for _ in range(2):
        daily.add(counts((MAY_1, "a", 2), (MAY_1, "a ", 3)), "second")
    assert_rows(daily.read(), [(MAY_1, "a", 3), (MAY_1, "a ", 3)])


def test_retry_completes_partially_written_batch(daily):
    with stopped_at(DailyTable, "mark_batch"):
        daily.add(counts((MAY_1, "a", 1)), "batch")
    daily.add(counts((MAY_1, "a", 1), (MAY_2, "a", 2)), "batch")
    assert_rows(daily.read(), [(MAY_1, "a", 1), (MAY_2, "a", 2)])


def test_replace_days_can_clear_partition_without_rewriting_others(warehouse, daily):
    daily.replace_days(counts((MAY_1, "a", 1), (MAY_2, "b", 2)), "first")
    unaffected_files = list_data_files(warehouse.folder, f"*/log_date={MAY_1}")
    daily.replace_days(counts(), "second", [MAY_2])
    assert_rows(daily.read(), [(MAY_1, "a", 1)])
    assert (
        unaffected_files
        and list_data_files(warehouse.folder, f"*/log_date={MAY_1}") == unaffected_files
    )


def test_tables_reopen_without_persistent_catalog(warehouse, daily, log):
    daily.add(counts((MAY_1, "a", 1)), "first")
    log.append(make_df([(2, "phone")], "id bigint, device string"), "20240501")
    reopened_warehouse = reopen_in_new_catalog(warehouse)
    reopened_table = DailyTable(
        reopened_warehouse, "daily", {"key": "varchar(5)"}, ["total"]
    )
    assert_rows(reopened_table.read(), [(MAY_1, "a", 1)])
    assert LogTable(reopened_warehouse).read().columns == log.read().columns
    assert_rows(
        LogTable(reopened_warehouse).read(),
        [(1, "ann", "web", None), (2, None, None, "phone")],
    )


def test_log_stores_uppercase_column_names_and_appends_by_name(spark, log):
    batch = make_df([("app", "bob", 2)], "CHANNEL string, Sender_Id string, id bigint")
    assert not log.append(batch, "second", SchemaPolicy.RECREATE)
    assert spark.table(log.name).columns[:3] == ["ID", "SENDER_ID", "CHANNEL"]
    assert_rows(log.read(), [(1, "ann", "web"), (2, "bob", "app")])


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (SchemaPolicy.EVOLVE, [(1, "ann", "web", None), (2, "bob", None, "phone")]),
        (SchemaPolicy.RECREATE, [("phone", "bob", 2)]),
    ],
)
def test_schema_drift_is_handled_according_to_policy(log, policy, expected):
    batch = make_df([("phone", "bob", 2)], "device string, sender_id string, id bigint")
    assert log.append(batch, "second", policy) == SchemaChange(
        ("device",), ("channel",)
    )
    assert_rows(log.read(), expected)


def test_empty_batch_does_not_recreate_log(log):
    log.append(make_df([], "id bigint, device string"), "second", SchemaPolicy.RECREATE)
    assert_rows(log.read(), [(1, "ann", "web")])


def test_rejected_batch_writes_nothing(log):
    invalid_cases = [
        ("id bigint, device string", (2, "phone"), SchemaPolicy.FAIL, "doesn't fit"),
        (
            "id string, sender_id string",
            ("2", "bob"),
            SchemaPolicy.EVOLVE,
            "can't match id",
        ),
        ("id bigint, Id bigint", (2, 2), SchemaPolicy.EVOLVE, "collide"),
        ("id bigint, load_id string", (2, "x"), SchemaPolicy.EVOLVE, "reserved"),
    ]
    for schema, row, policy, message in invalid_cases:
        with pytest.raises(SchemaError, match=message):
            log.append(make_df([row], schema), "second", policy)
    assert_rows(log.read(), [(1, "ann", "web")])


def test_temp_files_from_aborted_write_are_not_committed(warehouse, log):
    (file,) = list_data_files(warehouse.folder)
    stale_temp_dir = (
        local(warehouse.folder)
        / "processed_logs/_temporary/0/task_1/LOG_DATE=2024-05-01"
    )
    stale_temp_dir.mkdir(parents=True)
    (stale_temp_dir / file.name).write_bytes(file.read_bytes())
    log.append(log.read().selectExpr("id + 1 AS id", "sender_id", "channel"), "second")
    assert_rows(
        LogTable(reopen_in_new_catalog(warehouse)).read().select("id"), [(1,), (2,)]
    )


@pytest.mark.parametrize("policy", SchemaPolicy)
def test_append_rejects_narrowing_casts(warehouse, policy):
    log = LogTable(warehouse).fill_from(make_df([(1, 2)], "id bigint, cost bigint"))
    for value, data_type in [(0.75, "double"), ("free", "string")]:
        with pytest.raises(SchemaError, match=f"cost is stored as bigint.*{data_type}"):
            log.append(
                make_df([(2, value)], f"id bigint, cost {data_type}"), "second", policy
            )
    assert_rows(log.read(), [(1, 2)])


def test_append_widens_types_only_when_lossless(warehouse):
    table_schema = "id bigint, cost double, note string"
    batch_schema = "id bigint, cost bigint, note bigint"
    log = LogTable(warehouse).fill_from(make_df([(1, 0.75, "a")], table_schema))
    log.append(make_df([(2, 2, 7)], batch_schema), "second")
    with pytest.raises(Exception, match="cost is stored as double"):
        log.append(make_df([(3, 2**53 + 1, 7)], batch_schema), "third")
    assert_rows(log.read(), [(1, 0.75, "a"), (2, 2.0, "7")])


@pytest.mark.parametrize(
    ("owner", "step", "call_no"),
    [
        *((SharedPath, "move_to", n) for n in (2, 3, 6, 7)),
        (RewritableTable, "_point_at", 1),
    ],
)
def test_catalog_readers_see_all_rows_after_interrupted_rewrite(
    warehouse, owner, step, call_no
):
    log = LogTable(warehouse).fill_from(
        make_log((f"{MAY_1} 10:00:00", "ann", ""), (None, "ann", ""))
    )
    with stopped_at(owner, step, call_no):
        log.rewrite(
            [MAY_1, None], log.read_with_lineage().replace("ann", "ANN"), "mend"
        )
    catalog_df = warehouse.spark.newSession().table(log.name)
    assert_rows(
        catalog_df.selectExpr("id", "lower(sender_id)"), [(0, "ann"), (1, "ann")]
    )
    expected_sender = "ann" if (step, call_no) == ("move_to", 2) else "ANN"
    reopened_df = LogTable(reopen_in_new_catalog(warehouse)).read()
    assert_rows(
        reopened_df.select("id", "sender_id"),
        [(0, expected_sender), (1, expected_sender)],
    )


def test_rewritten_partition_supports_append_and_compaction(warehouse):
    def make_batch(row_id: int):
        return make_df(
            [(row_id, f"{MAY_1} 10:00:00")], "id bigint, created_time string"
        )

    log = LogTable(warehouse).fill_from(make_batch(0))
    for index in (1, 2):
        log.append(make_batch(index), f"load-{index}")
        assert log.compact(max_files=1) == 1
    assert (
        log.compact(max_files=1) == 0
        and len(log.read().filter("id >= 0").inputFiles()) == 1
    )
    reopened_table = LogTable(reopen_in_new_catalog(warehouse))
    assert_rows(reopened_table.read().select("id"), zip(range(3)))
    assert_rows(reopened_table.read_load("load-1").select("id"), [(1,)])


def test_journal_reports_partitions_of_completed_and_interrupted_loads(warehouse):
    log = LogTable(warehouse).fill_from(
        make_log((f"{MAY_1} 10:00:00", "ann", ""), ("", "bob", ""))
    )
    with stopped_at(SharedPath, "write_text", call_no=3):
        log.append(make_log((f"{MAY_2} 10:00:00", "cy", "")), "night")
    assert (
        log.journal.loads_from(0) == ["imported", "night"]
        and log.journal.loads_from(2) == []
    )
    assert (log.days_of("imported"), log.days_of("night")) == ({MAY_1, None}, {MAY_2})


def test_log_partitioned_by_load_id_is_rejected_but_can_be_imported(spark, warehouse):
    folder = str(warehouse.folder / "old_logs")
    legacy_df = make_df(
        [(1, None, "night")], "ID bigint, UPDATED_BY string, LOAD_ID string"
    )
    legacy_df.write.partitionBy("LOAD_ID").parquet(folder)
    with pytest.raises(SchemaError, match="adopt its rows"):
        LogTable(warehouse, "old_logs")
    assert_rows(
        LogTable(warehouse).fill_from(spark.read.parquet(folder)).read(), [(1,)]
    )
