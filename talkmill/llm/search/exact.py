"""Exact top-k search by distributed histogram selection.

Scores are computed per tile and never stored. In each pass, every tile builds a histogram of the
scores in each query's current range. The merged histograms identify the bin containing the k-th
score, which becomes the next range. A query is settled once its bin contains no more scores than it
still needs, or covers a single value. A final pass keeps the scores at or above that bin.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    shiftleft,
    size,
    sqrt,
    struct,
)

from talkmill.llm.core import arrays
from talkmill.llm.core.tasks import StagingArea, materialize
from talkmill.llm.search import vectors

_BIN_BITS = 8
# Components and scores saturate at this limit so that score differences still fit in 64 bits.
_LIMIT_BITS = 61
_LIMIT = 2**_LIMIT_BITS - 1
# Sentinel score for self-matches, below every search range.
_EXCLUDED_SCORE = -(2**62)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    scale: float = 1024,
    block_rows: int = vectors.BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query, breaking ties by lowest id.

    Each component x is quantised to floor(`scale` * x) and scores are integer inner products, so
    floating-point error can't affect the ranking. Components and scores saturate just below 2**61.
    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. `block_rows`
    sets the number of rows on each side of a tile.
    """
    with StagingArea() as staging:
        queries, candidates = (
            staging.keep(vectors.filter_valid_vectors(df))
            for df in (queries, candidates)
        )
        query_stats = _profile_vectors(queries, scale)
        candidate_stats = _profile_vectors(candidates, scale)
        n_blocks = tuple(
            lit(stats.rows // block_rows + 1)
            for stats in (query_stats, candidate_stats)
        )
        scorer = _Scorer(
            scale,
            min(query_stats.width, candidate_stats.width),
            query_stats.norm * candidate_stats.norm,
        )

        bits = math.frexp(min(scorer.bound, 2.0 ** (_LIMIT_BITS - 1)))[1] + 1
        lower_bound = lit(-(2 ** (bits - 1))).cast("long")
        pending, settled = (
            queries.withColumns({"low": lower_bound, "needed": lit(k)}),
            [],
        )
        while not settled or not pending.isEmpty():
            bin_bits = max(bits - _BIN_BITS, 0)
            histogram_fn = partial(_compute_histograms, scorer, bits, bin_bits)
            columns = {"row": "long", "bin": "long", "needed": "long", "scores": "long"}
            histograms = vectors.map_tiles(
                pending, candidates, n_blocks, histogram_fn, columns
            )
            narrowed = staging.keep(_narrow_score_ranges(pending, histograms, bin_bits))
            settled.append(narrowed.filter("settled"))
            pending, bits = narrowed.filter("NOT settled"), bin_bits

        columns = {"row": "long", "query_id": "long", "vec_id": "long", "score": "long"}
        settled_queries = reduce(DataFrame.union, settled)
        hits = vectors.map_tiles(
            settled_queries,
            candidates,
            n_blocks,
            partial(_find_hits, scorer, k),
            columns,
        )
        return materialize(
            vectors.rank_top_k(hits, k).select("query_id", "rank", "vec_id", "score")
        )


@dataclass(frozen=True)
class _Scorer:
    """Inner product scorer over the first `width` components, where abs(score) <= `bound`."""

    scale: float
    width: int
    bound: float

    def scores(self, queries: pa.Table, candidates: pa.Table) -> Iterator[tuple]:
        """Yield batches of `queries` with their score matrices against `candidates`."""
        candidate_matrix = self._quantised(candidates)
        candidate_ids = arrays.numbers(candidates["vec_id"])
        for rows in vectors.iter_query_slices(len(queries), len(candidates)):
            scores = self._products(self._quantised(queries[rows]), candidate_matrix)
            scores[
                arrays.numbers(queries[rows]["vec_id"])[:, None] == candidate_ids
            ] = _EXCLUDED_SCORE
            yield queries[rows], scores

    def _quantised(self, table: pa.Table) -> np.ndarray:
        max_abs = _LIMIT / self.scale
        components = vectors.to_matrix(table["embedding"], self.width)
        return np.floor(self.scale * components.clip(-max_abs, max_abs))

    def _products(
        self, query_matrix: np.ndarray, candidate_matrix: np.ndarray
    ) -> np.ndarray:
        float_scores = query_matrix @ candidate_matrix.T
        if self.bound < 2**53:
            return float_scores.astype(np.int64)
        # Intermediate overflow wraps around, so the result is exact if the true sum fits in int64.
        int_scores = query_matrix.astype(np.int64) @ candidate_matrix.astype(np.int64).T
        saturated = np.where(float_scores > 0, _LIMIT, -_LIMIT)
        return np.where(
            np.abs(float_scores) > 2 * _LIMIT,
            saturated,
            int_scores.clip(-_LIMIT, _LIMIT),
        )


def _profile_vectors(df: DataFrame, scale: float) -> Row:
    """Return the number of ``rows``, maximum ``width`` and a bound on the quantised ``norm``."""
    squared_norm = aggregate(
        "embedding",
        lit(1.0),
        lambda acc, x: acc + (F.abs(x.cast("double")) * scale + 1) ** 2,
    )
    return df.agg(
        count("*").alias("rows"),
        coalesce(F.max(size("embedding")), lit(0)).alias("width"),
        coalesce(sqrt(F.max(squared_norm)), lit(1.0)).alias("norm"),
    ).first()


def _compute_histograms(
    scorer: _Scorer, bits: int, bin_bits: int, queries: pa.Table, candidates: pa.Table
) -> Iterator[dict]:
    """Build histograms of a tile's scores in [low, low + 2**bits) with bin width 2**bin_bits."""
    n_bins = 2 ** (bits - bin_bits)
    for query_batch, scores in scorer.scores(queries, candidates):
        needed = arrays.numbers(query_batch["needed"]).astype(np.int64)
        # Scores below the range wrap around as uint64 and share an overflow bin with those above it.
        scores -= arrays.numbers(query_batch["low"])[:, None]
        bins = np.minimum(scores.view(np.uint64) >> bin_bits, n_bins).view(np.int64)
        counts = np.stack([np.bincount(row, minlength=n_bins + 1)[:-1] for row in bins])
        # Prune bins with enough scores above them: they can't hold the k-th score across all tiles.
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bins = np.nonzero((counts > 0) & (counts_above < needed[:, None]))
        row_ids = arrays.numbers(query_batch["row"])[rows]
        yield {
            "row": row_ids,
            "bin": bins,
            "needed": needed[rows],
            "scores": counts[rows, bins],
        }


def _narrow_score_ranges(
    queries: DataFrame, histograms: DataFrame, bin_bits: int
) -> DataFrame:
    """Narrow each query's score range to the lowest bin that contributes to its top k."""
    bin_window = Window.partitionBy("row").orderBy(desc("bin"))
    cutoff_bins = (
        histograms.groupBy("row", "bin", "needed")
        .agg(F.sum("scores").alias("scores"))
        .withColumn(
            "needed", col("needed") - F.sum("scores").over(bin_window) + col("scores")
        )
        .filter("needed > 0")
        .groupBy("row")
        .agg(F.min(struct("bin", "needed", "scores")).alias("last"))
    )
    return queries.join(cutoff_bins, "row").select(
        *("row", "vec_id", "embedding", "last.needed"),
        (col("low") + shiftleft("last.bin", bin_bits)).alias("low"),
        (expr("last.scores <= last.needed") | lit(bin_bits == 0)).alias("settled"),
    )


def _find_hits(
    scorer: _Scorer, k: int, queries: pa.Table, candidates: pa.Table
) -> Iterator[dict]:
    """Yield a tile's hits above each query's ``low`` cutoff, plus the `k` lowest ids tied at it."""
    for query_batch, scores in scorer.scores(queries, candidates):
        cutoffs = arrays.numbers(query_batch["low"])[:, None]
        ties = scores == cutoffs
        rows, columns = np.nonzero(
            (scores > cutoffs) | (ties & (ties.cumsum(axis=1) <= k))
        )
        yield {
            "row": arrays.numbers(query_batch["row"])[rows],
            "query_id": arrays.numbers(query_batch["vec_id"])[rows],
            "vec_id": arrays.numbers(candidates["vec_id"])[columns],
            "score": scores[rows, columns],
        }
