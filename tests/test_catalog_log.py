"""Tests for loading into a caller-owned catalog table. All rows are synthetic."""

import pytest

from talkmill.plans.log_load import load_log
from talkmill.schemas import SchemaError
from talkmill.tables.checkpoint import Checkpoint
from talkmill.tables.store import LogStore
from tests.support.comparing import assert_rows
from tests.support.frames import make_chat_export, make_prediction_export
from tests.support.watching import stopped_at

COLUMNS = """NOTE string, FINAL_INTENT varchar(5), MESSAGE_TEXT string, SENDER_ID string,
    LAST_UPDATED_TIME string, CREATED_TIME timestamp_ntz, INTENT_CONFIDENCE float,
    INTENT_NAME string, ID_CHATLOG bigint, ID int, CHANNEL string"""


@pytest.fixture
def own(spark, warehouse) -> LogStore:
    """A partitioned table with narrow types, an extra column and no threshold column."""
    table = f"spark_catalog.{warehouse.namespace}.own"
    spark.sql(f"CREATE TABLE {table} ({COLUMNS}) USING orc PARTITIONED BY (CHANNEL)")
    spark.sql(f"INSERT INTO {table} (ID, NOTE, CHANNEL) VALUES (1, 'old', 'app')")
    return LogStore.of_table(spark, table, str(warehouse.folder / "checkpoint"))


def load(store: LogStore, **values):
    chats_df = make_chat_export({"id": 7, "sender_id": "ann", "channel": "web"})
    row = {
        "id": 2,
        "id_chatlog": 7,
        "intent_name": "pay",
        "created_time": "2024-05-01 10:00:00",
    }
    return load_log(
        chats_df, make_prediction_export(row | {"id": 1}, row | values), store
    )


def assert_loaded(store: LogStore) -> None:
    log_df = store.log.read().selectExpr(
        "id", "note", "channel", "sender_id", "string(created_time)"
    )
    appended_row = (2, None, "web", "ann", "2024-05-01 10:00:00")
    assert_rows(log_df, [(1, "old", "app", None, None), appended_row])
    assert store.checkpoint.read() == "2024-05-01T10:00:00"


def test_load_preserves_existing_files_and_table_definition(spark, own):
    ddl = spark.sql(f"SHOW CREATE TABLE {own.log.name}").first()
    files_before = set(own.log.read().inputFiles())
    assert load(own, intent_confidence=0.5).written_rows == 1
    files_after = set(own.log.read().inputFiles())
    assert load(own, last_updated_time="2024-05-02 10:00:00").written_rows == 0
    assert_loaded(own)
    assert files_before < files_after == set(own.log.read().inputFiles())
    assert spark.sql(f"SHOW CREATE TABLE {own.log.name}").first() == ddl
    assert own.log.table_format() == "orc"


@pytest.mark.parametrize(
    "value",
    [
        {"id": 2**40},
        {"intent_name": "longer"},
        {"intent_confidence": 0.1},
        {"nlu_threshold": 0.5},
    ],
    ids=str,
)
def test_lossy_conversion_rejects_whole_batch(own, value):
    with pytest.raises(SchemaError, match="can't hold 1 values"):
        load(own, **value)
    assert (own.log.read().count(), own.checkpoint.read()) == (1, None)


def test_retry_recovers_unregistered_partition_and_advances_checkpoint(spark, own):
    with stopped_at(Checkpoint, "save"):
        load(own)
    table = own.log.name
    files = spark.table(table).inputFiles()
    location = (
        spark.sql(f"DESCRIBE EXTENDED {table}")
        .filter("col_name = 'Location'")
        .first()[1]
    )
    # Register a second table at the same location, without the interrupted load's partition.
    table_clauses = f"USING orc PARTITIONED BY (CHANNEL) LOCATION '{location}'"
    spark.sql(f"CREATE TABLE {table}_again ({COLUMNS}) {table_clauses}")
    spark.sql(f"ALTER TABLE {table}_again ADD PARTITION (CHANNEL = 'app')")
    retry_store = LogStore.of_table(spark, f"{table}_again", str(own.checkpoint.folder))
    assert load(retry_store).written_rows == 1
    assert_loaded(retry_store)
    assert len(retry_store.log.read().inputFiles()) == len(files)
    assert load(retry_store, last_updated_time="2024-05-02 10:00:00").written_rows == 0
