"""Draw bounded-size samples for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(df: DataFrame, max_rows: int, *columns: str) -> DataFrame:
    """Sample up to `max_rows` rows with the lowest hash of `columns`, regardless of partitioning.

    A limit alone would send `max_rows` rows from every partition to a single task. To avoid that,
    count the rows first and prefilter to a hash range that holds about twice the sample size.
    """
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1)
    row_hash = xxhash64(*columns)
    return (
        df.filter(row_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(row_hash)
        .limit(max_rows)
    )
