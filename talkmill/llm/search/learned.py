"""Approximate nearest neighbour search using learned partitions.

Based on Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (ICLR 2020): the k-NN
graph of a sample is split into balanced partitions, and a classifier is trained to extend them to
the whole vector space. It assigns every row to one partition and routes each query to its most
probable partitions, whose rows are then scored exactly. Zero vectors are excluded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exists, explode, expr, lit

from talkmill.llm.core import arrays
from talkmill.llm.core.sampling import bounded_sample
from talkmill.llm.core.tasks import prepare_session, materialize
from talkmill.llm.search import graph, vectors
from talkmill.llm.search.router import Router, train_router

# Minimum number of sampled training vectors per partition.
_MIN_PARTITION_SIZE = 16


@dataclass(frozen=True)
class LearnedIndex:
    """The indexed `rows` with their ``partition``, the partition `sizes`, and the `router`."""

    rows: DataFrame
    sizes: np.ndarray
    router: Router
    block_rows: int

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's top `k` by inner product in its `probes` most probable partitions.

        More partitions are probed until a query has `k` candidates or the index is exhausted. The
        result has ``query_id``, ``rank`` (1-based; ties go to the lower id), ``vec_id`` and
        ``score``, which is summed over the original components in order, in double precision.
        """
        hits = self._search(_filter_nonzero_vectors(queries), k, probes)
        return hits.select("query_id", "rank", "vec_id", "score")

    def recall_by_probes(
        self, queries: DataFrame, k: int, *, trials: int = 512
    ) -> np.ndarray:
        """Return the recall at `k` for each number of probes, starting from one.

        Measured on a sample of at most `trials` queries against a brute-force search of all rows.
        """
        sample = materialize(_sample_vectors(_filter_nonzero_vectors(queries), trials))
        routes = sample.select(
            "row", self._route(k, self.router.partitions).alias("route")
        )
        exact_hits = self._search(sample, k, self.router.partitions).join(routes, "row")
        probe_ranks = exact_hits.select(
            expr("array_position(route, partition) - 1").alias("partition")
        )
        counts = _counts(probe_ranks, self.router.partitions)
        return counts.cumsum() / counts.sum() if counts.any() else np.ones(len(counts))

    def _search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        routed = materialize(queries.withColumn("route", self._route(k, probes)))
        exploded = routed.select(
            "row", "vec_id", "embedding", explode("route").alias("partition")
        )
        # To handle skew, partitions with many rows or queries get proportionally more tiles.
        block_counts = tuple(
            lit((counts // self.block_rows + 1).tolist())[col("partition")]
            for counts in (_counts(exploded, self.router.partitions), self.sizes)
        )
        columns = dict.fromkeys(["row", "query_id", "partition", "vec_id"], "long")
        rerank = partial(_rerank, k, self.router.width)
        hits = vectors.map_tiles(
            exploded,
            self.rows,
            block_counts,
            rerank,
            columns | {"score": "double"},
            ("partition",),
        )
        return vectors.rank_top_k(hits, k)

    def _route(self, k: int, probes: int) -> Column:
        router, sizes = self.router, self.sizes

        @arrow_udf("array<long>")
        def route(embeddings: pa.Array) -> pa.Array:
            order = np.argsort(
                -router.logits(vectors.to_matrix(embeddings, router.width)), axis=1
            )
            rows_before = sizes[order].cumsum(axis=1) - sizes[order]
            probed = (np.arange(router.partitions) < probes) | (rows_before <= k)
            return arrays.to_list_column(
                order[probed], arrays.lengths_to_offsets(probed.sum(axis=1))
            )

        return route("embedding")


def build_index(
    candidates: DataFrame,
    *,
    partitions: int = 256,
    sample_size: int = 2**14,
    degree: int = 20,
    block_rows: int = vectors.BLOCK_ROWS,
) -> LearnedIndex:
    """Index the valid, nonzero vectors in `candidates` and materialize them to shared storage.

    The router is fitted on a hash-based sample of at most `sample_size` rows, each linked to
    `degree` neighbours. `partitions` is rounded down to a power of two that this sample can fill. A
    search task holds about `block_rows` queries and `block_rows` candidates.
    """
    valid_df = _filter_nonzero_vectors(candidates)
    width = valid_df.agg(F.max(F.size("embedding"))).first()[0] or 1
    points = vectors.to_matrix(
        _sample_vectors(valid_df, sample_size).toArrow()["embedding"], width
    )
    router = _fit_router(points, partitions, degree)

    @arrow_udf("long")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(vectors.to_matrix(embeddings, width)).argmax(axis=1)
        )

    prepare_session(candidates.sparkSession)
    indexed_df = materialize(
        valid_df.withColumn("partition", assign_partition("embedding"))
    )
    return LearnedIndex(
        indexed_df, _counts(indexed_df, router.partitions), router, block_rows
    )


def _fit_router(points: np.ndarray, partitions: int, degree: int) -> Router:
    rng = np.random.default_rng(0)
    levels = (
        max(min(partitions, len(points) // _MIN_PARTITION_SIZE), 1).bit_length() - 1
    )
    targets = np.zeros((len(points), 2**levels), np.float32)
    if levels:
        scaled = (points / np.abs(points).max()).astype(np.float32)
        neighbours = graph.build_knn_graph(scaled, min(degree, len(points) - 1))
        assignments = graph.partition_graph(neighbours, levels, rng)
        # Use soft labels: a query needs the partitions of both a point and its neighbours.
        for labels in (assignments, *assignments[neighbours].T):
            targets[np.arange(len(points)), labels] += 1 / (1 + neighbours.shape[1])
    return train_router(points, targets, rng)


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return vectors.filter_valid_vectors(
        df.filter(exists("embedding", lambda value: value != 0))
    )


def _sample_vectors(df: DataFrame, size: int) -> DataFrame:
    return bounded_sample(df, size, "vec_id", "embedding")


def _counts(df: DataFrame, partitions: int) -> np.ndarray:
    counts = np.zeros(partitions, np.int64)
    for partition, count in df.groupBy("partition").count().collect():
        counts[partition] = count
    return counts


def _rerank(
    k: int, width: int, queries: pa.Table, candidates: pa.Table
) -> Iterator[dict]:
    """Yield each query's top `k` candidates in a tile, plus any ties within rounding error."""
    candidate_matrix, candidate_ids = _drop_excess_duplicates(candidates, width, k)
    # Matrix multiplication rounds differently by row position, so use it only for shortlisting.
    tolerance = 4 * width * np.finfo(float).eps * np.abs(candidate_matrix).max(axis=0)
    for rows in vectors.iter_query_slices(len(queries), len(candidate_ids)):
        batch = queries[rows]
        query_matrix = vectors.to_matrix(batch["embedding"], width)
        query_ids = arrays.numbers(batch["vec_id"])
        approx_scores = query_matrix @ candidate_matrix.T
        is_self_match = query_ids[:, None] == candidate_ids
        approx_scores[is_self_match] = -np.inf
        kth = max(len(candidate_ids) - k, 0)
        cutoffs = (
            np.partition(approx_scores, kth)[:, kth] - np.abs(query_matrix) @ tolerance
        )
        query_idx, candidate_idx = np.nonzero(
            ~((approx_scores < cutoffs[:, None]) | is_self_match)
        )
        scores = np.zeros(len(query_idx))
        for dim in range(width):
            scores += (
                query_matrix[query_idx, dim] * candidate_matrix[candidate_idx, dim]
            )
        yield {
            "row": arrays.numbers(batch["row"])[query_idx],
            "query_id": query_ids[query_idx],
            "partition": arrays.numbers(batch["partition"])[query_idx],
            "vec_id": candidate_ids[candidate_idx],
            "score": scores,
        }


def _drop_excess_duplicates(
    candidates: pa.Table, width: int, k: int
) -> tuple[np.ndarray, ...]:
    """Keep only duplicate vectors that can rank: the `k` lowest ids, plus one for a self-match."""
    matrix = vectors.to_matrix(candidates["embedding"], width)
    vector_bytes = matrix.view(f"S{matrix.itemsize * width}").ravel()
    order = np.argsort(vector_bytes, kind="stable")
    ids = arrays.numbers(candidates["vec_id"])[order]
    is_new_vector = arrays.is_run_start(vector_bytes[order])
    is_new_id = is_new_vector | arrays.is_run_start(ids)
    id_ordinals = np.cumsum(is_new_id)
    id_ranks = id_ordinals - np.maximum.accumulate(id_ordinals * is_new_vector)
    keep_mask = (id_ranks <= k) & (arrays.positions_in_run(is_new_id) < k)
    return matrix[order[keep_mask]], ids[keep_mask]
