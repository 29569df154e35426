"""Sort the suffixes of multiple strings together using the difference cover {1, 2} modulo 3.

This is DC3 (Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction", 2006),
with a distributed sample sort for each of its steps:

1. Sort the triples of symbols at the *sampled* positions, 1 and 2 modulo 3, and name them by rank.
2. Recurse on the strings of names, which are two thirds as long, to rank the sampled suffixes.
3. Merge in the remaining suffixes. Any two suffixes reach sampled positions after a common shift of
   at most two, so comparing two symbols and one rank determines their order.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from talkmill.llm.core.tasks import StagingArea
from talkmill.llm.suffix_dedup.sample_sort import (
    RankingSpec,
    SampleSort,
    as_records,
    count_smaller,
    read_int64_column,
)

# For each pair of positions modulo 3, the smallest shift that moves both to sampled positions.
_SHIFTS = ((1, 1, 2), (1, 0, 0), (2, 0, 0))
# Suffix record layout: position modulo 3, the first two symbols, and the ranks at shifts 0 to 2.
_SUFFIX_FIELDS = 6
# Big-endian, so that bytewise comparison of records matches numeric order.
_FIELD_DTYPE = np.dtype(">i8")


def rank_suffixes(
    strings: DataFrame, depth: int, sorter: SampleSort, staging: StagingArea
) -> DataFrame:
    """Rank all suffixes of `strings` by at least their first `depth` symbols.

    Each row has a ``block`` number and its ``symbols``, positive 64-bit integers packed into one
    binary value. The result, stored in `staging`, has each block's suffix ``ranks`` in the same
    format. Suffixes that match up to `depth` are adjacent, in arbitrary order. Each recursion level
    triples the depth, so the number of levels is independent of corpus size and repeat length.
    """
    if depth <= 1:
        return strings.withColumnRenamed("symbols", "ranks")
    with StagingArea() as level_staging:
        triple_ranks = sorter.rank(
            strings, RankingSpec(_build_sample_triples, 3 * 8), level_staging
        )
        sample_ranks = rank_suffixes(
            triple_ranks.toDF("block", "symbols"),
            math.ceil(depth / 3),
            sorter,
            level_staging,
        )
        merge_spec = RankingSpec(
            _build_suffix_records, _SUFFIX_FIELDS * 8, _count_smaller_suffixes
        )
        return sorter.rank(strings.join(sample_ranks, "block"), merge_spec, staging)


def _get_sample_positions(length: int) -> np.ndarray:
    """Return sampled positions up to `length` inclusive, so each half ends in a padded triple."""
    return np.concatenate([np.arange(1, length + 1, 3), np.arange(2, length + 1, 3)])


def _build_sample_triples(block: pa.RecordBatch) -> np.ndarray:
    symbols = read_int64_column(block, "symbols")
    padded = np.pad(symbols, (0, 3)).astype(_FIELD_DTYPE)
    return as_records(
        padded[_get_sample_positions(len(symbols))[:, None] + np.arange(3)]
    )


def _build_suffix_records(block: pa.RecordBatch) -> np.ndarray:
    symbols = read_int64_column(block, "symbols")
    length = len(symbols)
    ranks = np.zeros(length + 2, np.int64)
    ranks[_get_sample_positions(length)] = read_int64_column(block, "ranks")
    ranks[length] = 0
    shifted_ranks = [ranks[shift : shift + length] for shift in range(3)]
    fields = [np.arange(length) % 3, symbols, np.append(symbols[1:], 0), *shifted_ranks]
    return as_records(np.column_stack(fields).astype(_FIELD_DTYPE))


def _count_smaller_suffixes(records: np.ndarray, ref_records: np.ndarray) -> np.ndarray:
    """Count the `ref_records` smaller than each suffix, summing over the three residue classes."""
    suffixes, ref_suffixes = (
        side.view(_FIELD_DTYPE).reshape(-1, _SUFFIX_FIELDS)
        for side in (records, ref_records)
    )
    counts = np.zeros(len(suffixes), np.int64)
    ref_groups = [ref_suffixes[ref_suffixes[:, 0] == residue] for residue in range(3)]
    for residue, shifts in enumerate(_SHIFTS):
        rows = np.flatnonzero(suffixes[:, 0] == residue)
        group = suffixes[rows]
        for ref_group, shift in zip(ref_groups, shifts):
            key = [*range(1, 1 + shift), 3 + shift]
            counts[rows] += count_smaller(
                as_records(group[:, key]), as_records(ref_group[:, key])
            )
    return counts
