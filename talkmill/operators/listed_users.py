"""Match rows against a user list of any size, joining on normalized user ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from talkmill.functions.text import clean_id
from talkmill.operators.lookup import find_hot_keys, lookup_join, prefilter_by_keys
from talkmill.runtime import materialize
from talkmill.schemas import require_columns

IS_LISTED = "_is_listed"

# Broadcast threshold for the user list, including the hash table overhead of each entry.
MAX_BROADCAST_BYTES = 2**26
_ENTRY_BYTES = 64


class ListedUsers:
    """The distinct users in column ``sender_id``. Null and blank ids are ignored."""

    def __init__(self, users: DataFrame):
        require_columns(users, ["sender_id"], "the listed users")
        self._users = materialize(
            users.select(clean_id().alias("_user")).distinct().dropna()
        )
        self.count, id_bytes = self._users.selectExpr(
            "count(*)", "sum(octet_length(_user))"
        ).first()
        self._is_small = (
            id_bytes or 0
        ) + _ENTRY_BYTES * self.count <= MAX_BROADCAST_BYTES

    def rows_per(self, rows: DataFrame, key: str) -> dict:
        """Count the listed users' `rows` by a low-cardinality `key`, such as a date."""
        senders = rows.filter("sender_id IS NOT NULL").select(
            key, clean_id().alias("_user")
        )
        user_counts = (
            prefilter_by_keys(senders, "_user", self._users, self.count)
            .groupBy(key, "_user")
            .count()
        )
        return dict(
            user_counts.join(self._users, "_user", "semi")
            .groupBy(key)
            .sum("count")
            .collect()
        )

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add the `IS_LISTED` flag to `rows`, shuffling only if the list can't be broadcast."""
        keyed = rows.withColumn("_user", clean_id())
        users = self._users
        users = users.withColumn(IS_LISTED, lit(True))
        if self._is_small:
            joined = keyed.join(broadcast(users), "_user", "left")
        else:
            joined = lookup_join(keyed, users, "_user", find_hot_keys(keyed, "_user"))
        return joined.drop("_user").fillna(False, IS_LISTED)
