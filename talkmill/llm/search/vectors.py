"""Helpers shared by both searches: vector filtering, query-candidate tiling and top-k ranking."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from talkmill.llm.core import arrays
from talkmill.llm.core.tasks import prepare_session

BLOCK_ROWS = 2**14
_MAX_SCORES_IN_MEMORY = 2**20


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite vectors with a non-null id and add a ``row`` id, stable once materialized."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return vectors.filter(col("vec_id").isNotNull() & is_finite).select(
        monotonically_increasing_id().alias("row"),
        col("vec_id").cast("long").alias("vec_id"),
        "embedding",
    )


def to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, truncated or zero-padded to `width` columns."""
    values, offsets = arrays.to_ragged_lists(embeddings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def iter_query_slices(num_queries: int, num_candidates: int) -> Iterator[slice]:
    """Yield query slices whose scores against `num_candidates` candidates fit in memory."""
    step = max(_MAX_SCORES_IN_MEMORY // max(num_candidates, 1), 1)
    return (slice(start, start + step) for start in range(0, num_queries, step))


def map_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    block_counts: tuple[Column, Column],
    func: Callable[[pa.Table, pa.Table], Iterator[dict]],
    schema: dict[str, str],
    join_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Apply `func` to each pair of query and candidate blocks with matching `join_keys`.

    Each side is hashed on ``row`` into the number of blocks given in `block_counts`. `func`
    receives both sides of a tile, with the candidates sorted by id, and yields columns matching
    `schema`, which supports only longs and doubles.
    """
    arrow_types = {"long": pa.int64(), "double": pa.float64()}
    arrow_schema = pa.schema(
        {name: arrow_types[dtype] for name, dtype in schema.items()}
    )

    def group_by_tile(df: DataFrame, side: int):
        block_id = pmod(xxhash64("row"), block_counts[side])
        other_block_ids = explode(
            sequence(lit(0), block_counts[1 - side].cast("long") - 1)
        )
        df = df.withColumn(f"block_{side}", block_id).withColumn(
            f"block_{1 - side}", other_block_ids
        )
        return df.groupBy(*join_keys, "block_0", "block_1")

    def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        batches = (
            func(query_block, candidate_block.sort_by("vec_id"))
            if query_block and candidate_block
            else ()
        )
        return pa.Table.from_batches(
            [pa.record_batch(batch, arrow_schema) for batch in batches], arrow_schema
        )

    prepare_session(queries.sparkSession)
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
    return (
        group_by_tile(queries, 0)
        .cogroup(group_by_tile(candidates, 1))
        .applyInArrow(process_tile, ddl)
    )


def rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` `hits` per query ``row`` with their ``rank``; ties go to the lower id."""
    window = Window.partitionBy("row").orderBy(desc("score"), "vec_id")
    return hits.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)
