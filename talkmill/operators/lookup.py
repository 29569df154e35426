"""Skew-resistant lookup joins, and prefilters for joining a large table with a small batch.

Adaptive query execution can't split a skewed join whose other side is deduplicated on the same
key, which is exactly the case when joining predictions to their chats. Hot keys are therefore
identified up front and handled by a broadcast join with at most one row per key. All other keys
use a shuffle join that reuses the partitioning from the deduplication.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, spark_partition_id, when

from talkmill.schemas import quoted

# Minimum row count of a hot key. Keys with fewer rows don't overload a task.
HOT_KEY_ROWS = 50_000
# Any key outside this many most frequent keys accounts for less than 0.1% of all rows.
MAX_HOT_KEYS = 1000
# Batches of up to this many rows have their keys broadcast as 8-byte hashes.
MAX_BROADCAST_KEYS = 1_000_000
# Larger batches broadcast a Bloom filter of at most this many 64-bit words, until it saturates.
FILTER_WORDS = 2**22
MAX_FILTERED_KEYS = 24 * FILTER_WORDS


def find_hot_keys(rows: DataFrame, key: str, *, at_most: int | None = None) -> list:
    """Return the most frequent non-null values of `key`, using one scan of that column.

    `at_most` is an upper bound on the number of relevant rows. The scan is skipped if the bound
    is too low for any key to be hot.
    """
    if at_most is not None and at_most < HOT_KEY_ROWS:
        return []
    hot_counts = (
        rows.groupBy(key)
        .count()
        .filter(f"{key} IS NOT NULL AND count >= {HOT_KEY_ROWS}")
    )
    return [value for value, _ in hot_counts.orderBy(desc("count")).head(MAX_HOT_KEYS)]


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, hot_keys: Sequence
) -> DataFrame:
    """Left join `rows` to the lookup `table` on `key`, using null-safe equality.

    `table` must have at most one row per key and share no other column name with `rows`. Null is
    always treated as a hot key. `hot_keys` affects only the query plan, never the result.
    """
    if len(hot_keys) > MAX_HOT_KEYS:
        raise ValueError(
            f"at most {MAX_HOT_KEYS} keys can be broadcast, got {len(hot_keys)}"
        )
    is_hot = expr(f"{key} IS NULL") | col(key).isin(list(hot_keys))
    value_cols = [quoted(name) for name in table.columns if name != key]

    def select_lookup_side(label: str, condition: Column) -> DataFrame:
        aliased_cols = (f"{name} AS _{label}_{i}" for i, name in enumerate(value_cols))
        return table.filter(condition).selectExpr(
            f"{key} AS _{label}_key", *aliased_cols
        )

    # Salt hot rows with their input partition id; they pass through the shuffle join unmatched.
    salt = spark_partition_id().cast(rows.schema[key].dataType)
    salted = rows.withColumn("_route", when(is_hot, salt).otherwise(col(key)))
    merged_cols = (
        f"coalesce(_cold_{i}, _hot_{i}) AS {name}" for i, name in enumerate(value_cols)
    )
    return (
        salted.join(
            select_lookup_side("cold", ~is_hot),
            expr("_route = _cold_key") & ~is_hot,
            "left",
        )
        .join(
            broadcast(select_lookup_side("hot", is_hot)),
            expr(f"{key} <=> _hot_key"),
            "left",
        )
        .selectExpr(*map(quoted, rows.columns), *merged_cols)
    )


def prefilter_by_keys(
    table: DataFrame, key: str, batch_keys: DataFrame, batch_size: int
) -> DataFrame:
    """Drop rows of a large `table` that can't match a smaller batch, before any shuffle.

    `batch_keys` has `batch_size` rows and one column of the same type as `key`. Matching is
    null-safe and has no false negatives. False positives are possible, and very large batches
    skip the filter entirely, so the subsequent join must do the exact matching.
    """
    return (
        table
        if batch_size > MAX_FILTERED_KEYS
        else _apply_bloom_filter(table, key, batch_keys, batch_size)
    )


def get_prefilter_complement(
    table: DataFrame, key: str, batch_keys: DataFrame, batch_size: int
) -> DataFrame:
    """Return exactly the rows that `prefilter_by_keys` drops."""
    if batch_size > MAX_FILTERED_KEYS:
        return table.limit(0)
    return _apply_bloom_filter(table, key, batch_keys, batch_size, "anti")


def _apply_bloom_filter(
    table: DataFrame,
    key: str,
    batch_keys: DataFrame,
    batch_size: int,
    how: str = "semi",
) -> DataFrame:
    batch_hashes = batch_keys.selectExpr("xxhash64(*) AS _wanted")
    key_hash = f"xxhash64({key})"
    if batch_size <= MAX_BROADCAST_KEYS:
        return table.join(broadcast(batch_hashes), expr(f"{key_hash} = _wanted"), how)

    def word_index_sql(hash_expr: str) -> str:
        return f"pmod({hash_expr}, {FILTER_WORDS})"

    def bitmask_sql(hash_expr: str) -> str:
        return " | ".join(
            f"shiftleft(1L, int({hash_expr} >> {shift} & 63))" for shift in (40, 46, 52)
        )

    by_word = batch_hashes.groupBy(expr(f"{word_index_sql('_wanted')} AS _word"))
    bloom = by_word.agg(expr(f"bit_or({bitmask_sql('_wanted')}) AS _bits"))
    may_match = expr(
        f"{word_index_sql(key_hash)} = _word AND ({bitmask_sql(key_hash)} | _bits) = _bits"
    )
    return table.join(broadcast(bloom), may_match, how)
