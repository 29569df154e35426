"""Join the chat stream with the prediction stream to find unanswered messages and wait times."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from talkmill.functions.times import microseconds_between, time_slot
from talkmill.operators.cleaning import parse_timestamps
from talkmill.operators.days import get_time_bounds
from talkmill.schemas import SOURCE_ORDER
from talkmill.streaming.runner import StreamRun, with_validated_source_order
from talkmill.tables.batches import BatchTable
from talkmill.tables.warehouse import Warehouse

# A prediction answers its chat if it was created between zero and this many seconds after it.
ANSWER_WINDOW_SECONDS = 600

_ARRIVALS_SCHEMA = f"is_chat boolean, {SOURCE_ORDER} bigint, chat_id bigint, created_time timestamp_ntz"
_MATCHES_SCHEMA = (
    "chat_src_ord bigint, prediction_src_ord bigint, chat_id bigint, wait_us bigint"
)


class AnswerMatches:
    """Matches between chats and the predictions that answer them, regardless of arrival order."""

    def __init__(self, warehouse: Warehouse, name: str = "chat_answers"):
        self._arrivals = BatchTable(warehouse, f"{name}_arrivals", _ARRIVALS_SCHEMA)
        self._matches = BatchTable(warehouse, name, _MATCHES_SCHEMA)
        self.tables = (self._arrivals, self._matches)

    def read(self) -> DataFrame:
        """Return all matches so far, plus one row for each chat row that is still unanswered."""
        matches_df = self._matches.read()
        chats_df = self._arrivals.read().filter("is_chat")
        unanswered_df = chats_df.selectExpr(
            f"{SOURCE_ORDER} AS chat_src_ord", "chat_id"
        ).join(matches_df.select("chat_src_ord").distinct(), "chat_src_ord", "anti")
        return matches_df.unionByName(unanswered_df, allowMissingColumns=True)

    def follow(
        self, chats_df: DataFrame, predictions_df: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        """Start a query that matches the two streams. Duplicate and late rows are kept."""
        events_df = _arrivals(chats_df, "id", True).unionByName(
            _arrivals(predictions_df, "id_chatlog", False)
        )
        return run.start(events_df, self._match)

    def _match(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write the matches where at least one side comes from this batch."""
        self._arrivals.write(batch_df, batch_id)
        new_df = self._arrivals.read_batch(batch_id)
        earliest, latest = get_time_bounds(
            new_df, "created_time", "created_time", ANSWER_WINDOW_SECONDS
        )
        existing_df = self._arrivals.read_without(batch_id)
        existing_df = existing_df.filter(col("created_time").between(earliest, latest))
        self._matches.write(
            _join_chats_to_predictions(new_df, new_df.union(existing_df)).union(
                _join_chats_to_predictions(existing_df, new_df)
            ),
            batch_id,
        )


def _arrivals(export_df: DataFrame, chat_id_column: str, is_chat: bool) -> DataFrame:
    events_df = with_validated_source_order(export_df, numbered=True).selectExpr(
        f"{is_chat} AS is_chat",
        SOURCE_ORDER,
        f"{chat_id_column} AS chat_id",
        "created_time",
    )
    return parse_timestamps(events_df).dropna()


def _join_chats_to_predictions(
    chat_source_df: DataFrame, prediction_source_df: DataFrame
) -> DataFrame:
    """Join on chat id and time bucket, so rows of a hot key are compared only when close in time."""
    time_bucket = time_slot("created_time", ANSWER_WINDOW_SECONDS)
    chats_df = chat_source_df.filter("is_chat").select(
        "chat_id",
        explode(array(time_bucket, time_bucket + 1)).alias("slot"),
        col(SOURCE_ORDER).alias("chat_src_ord"),
        col("created_time").alias("asked"),
    )
    predictions_df = prediction_source_df.filter("NOT is_chat").select(
        "chat_id",
        time_bucket.alias("slot"),
        col(SOURCE_ORDER).alias("prediction_src_ord"),
        col("created_time").alias("answered"),
    )
    return (
        chats_df.join(predictions_df, ["chat_id", "slot"])
        .filter(
            f"answered BETWEEN asked AND asked + INTERVAL {ANSWER_WINDOW_SECONDS} SECONDS"
        )
        .select(
            "chat_src_ord",
            "prediction_src_ord",
            "chat_id",
            microseconds_between(col("asked"), col("answered")).alias("wait_us"),
        )
    )
