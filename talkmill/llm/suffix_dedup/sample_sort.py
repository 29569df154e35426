"""Rank records globally with a distributed sample sort, and return the ranks per source block.

Records are fixed-width byte strings. They are shuffled in *parcels*, one packed message per block
and range bucket, so each record costs a small fraction of a Spark row. Each block deduplicates its
records before the shuffle, so even a record that makes up a third of the input can't skew a bucket.

Large sorts partition in two levels: into ranges by global splitters, then into buckets by per-range
splitters. This keeps bucket sizes stable, and no task needs the splitters of every bucket.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from talkmill.llm.core import arrays
from talkmill.llm.core.tasks import StagingArea, flat_map_batches, map_groups

# With more buckets than this in a single level, each parcel would hold only a few records.
ONE_CUT_BUCKETS = 2**12
# Per-level limit, so that a rank can encode both partition indices and a position in the bucket.
_MAX_PARTITIONS = 2**15
_SAMPLES_PER_BUCKET = 8
_MESSAGE_SCHEMA = "block long, bucket long, content binary"


def count_smaller(records: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """For each record, count the entries of `reference` that precede it in byte order."""
    return np.searchsorted(np.sort(reference, kind="stable"), records)


def as_records(rows: np.ndarray) -> np.ndarray:
    """Convert each row of a matrix to a fixed-width byte string."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1] * rows.itemsize}").ravel()


@dataclass(frozen=True)
class RankingSpec:
    """Defines how to extract `width`-byte records from a block (a one-row batch) and order them."""

    records_of: Callable[[pa.RecordBatch], np.ndarray]
    width: int
    count_smaller: Callable[[np.ndarray, np.ndarray], np.ndarray] = count_smaller

    def read(self, column: pa.ChunkedArray) -> np.ndarray:
        return as_records(arrays.to_ragged_bytes(column)[0].reshape(-1, self.width))


@dataclass(frozen=True)
class SampleSort:
    """Sample sort with about `bucket_records` records per bucket and `fan_out` buckets per range.

    Neither setting affects the sort order.
    """

    bucket_records: int
    fan_out: int = 1

    @classmethod
    def for_blocks(cls, count: int, records_per_block: int) -> Self:
        """Configure a sort for `count` blocks, with buckets the same size as the blocks."""
        max_ranges = max(ONE_CUT_BUCKETS, math.isqrt(count))
        return cls(records_per_block, max(math.ceil(count / max_ranges), 1))

    def rank(
        self, blocks: DataFrame, spec: RankingSpec, stages: StagingArea
    ) -> DataFrame:
        """Return the record ``ranks`` of each ``block``, as int64s packed into one binary value.

        Ranks are positive, non-contiguous, order-preserving, and equal for equal records.
        `blocks` is read twice, and the result is materialized in `stages`.
        """
        sampled = _sample_records(blocks, spec, self.bucket_records * self.fan_out)
        sample_table = (
            sampled.orderBy("draw")
            .limit(_MAX_PARTITIONS * _SAMPLES_PER_BUCKET)
            .toArrow()
        )
        partition_fn = partial(
            _partition_records, spec, _choose_splitters(spec, sample_table), 0
        )
        parcels = flat_map_batches(blocks, partition_fn, _MESSAGE_SCHEMA)
        if self.fan_out == 1:
            return stages.keep(_gather_ranks_by_block(_rank_buckets(parcels, spec)))
        with StagingArea() as local_stages:
            return stages.keep(
                _gather_ranks_by_block(
                    self._ranked_by_range(parcels, spec, local_stages)
                )
            )

    def _ranked_by_range(
        self, parcels: DataFrame, spec: RankingSpec, stages: StagingArea
    ) -> DataFrame:
        """Rank each range by grouping its parcels into bundles, the blocks of the second level."""
        bucket = col("bucket")
        salt = pmod(xxhash64("block"), lit(self.fan_out))
        by_bundle = parcels.groupBy(
            "bucket", (bucket * self.fan_out + salt).alias("bundle")
        )
        aggregated = by_bundle.agg(collect_list(struct("block", "content")))
        staged = stages.keep(aggregated.toDF("bucket", "block", "parcels"))
        bundles = staged.filter("bucket >= 0")
        bundle_spec = replace(spec, records_of=partial(_read_bundle_records, spec))

        sampled = _sample_records(bundles, bundle_spec, self.bucket_records)
        sampled = sampled.withColumn("bucket", expr(f"block DIV {self.fan_out}"))
        splitter_fn = partial(_choose_range_splitters, bundle_spec)
        splitters = map_groups(
            sampled, ["bucket"], splitter_fn, "bucket long, splitters binary"
        )
        with_splitters = bundles.join(splitters, "bucket", "left")
        repartitioned = flat_map_batches(
            with_splitters,
            partial(_partition_within_range, bundle_spec),
            _MESSAGE_SCHEMA,
        )

        sizes_sql = f"transform(parcels, parcel -> length(parcel.content) DIV {spec.width}) AS sizes"
        source_blocks = bundles.selectExpr(
            "block", "bucket", "parcels.block AS senders", sizes_sql
        )
        ranked = source_blocks.join(
            _gather_ranks_by_block(_rank_buckets(repartitioned, bundle_spec)), "block"
        )
        inverse_indices = staged.filter("bucket < 0").select(
            "bucket", inline("parcels")
        )
        return flat_map_batches(ranked, _unpack_bundles, _MESSAGE_SCHEMA).unionByName(
            inverse_indices
        )


def iter_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for i in range(len(batch)))


def read_int64_column(block: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    """Decode a binary column as an array of 64-bit integers."""
    return arrays.to_ragged_bytes(block[column])[0].view(np.int64)


def _sample_records(
    blocks: DataFrame, spec: RankingSpec, partition_size: int
) -> DataFrame:
    """Sample enough records to choose splitters about `partition_size` records apart."""
    sample_fn = partial(_sample_batch, spec, _SAMPLES_PER_BUCKET / partition_size)
    return flat_map_batches(blocks, sample_fn, "block long, draw double, record binary")


def _rank_buckets(parcels: DataFrame, spec: RankingSpec) -> DataFrame:
    return map_groups(parcels, ["bucket"], partial(_rank_bucket, spec), _MESSAGE_SCHEMA)


def _gather_ranks_by_block(messages: DataFrame) -> DataFrame:
    return map_groups(
        messages, ["block"], _assemble_block_ranks, "block long, ranks binary"
    )


def _sample_batch(
    spec: RankingSpec, rate: float, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batch):
        block_id = block["block"][0].as_py()
        records = spec.records_of(block)
        draws = np.random.default_rng(block_id).random(len(records))
        sample = records[draws < rate]
        content = arrays.to_binary_column(sample, np.arange(len(sample) + 1))
        block_ids = np.full(len(sample), block_id)
        yield pa.record_batch(
            {"block": block_ids, "draw": draws[draws < rate], "record": content}
        )


def _choose_splitters(spec: RankingSpec, sample_table: pa.Table) -> np.ndarray:
    sample = spec.read(sample_table["record"])
    step = max(_SAMPLES_PER_BUCKET, math.ceil(len(sample) / _MAX_PARTITIONS))
    return sample[np.argsort(spec.count_smaller(sample, sample))[step::step]]


def _choose_range_splitters(spec: RankingSpec, sample_table: pa.Table) -> pa.Table:
    splitters = _choose_splitters(spec, sample_table).tobytes()
    return pa.table({"bucket": sample_table["bucket"][:1], "splitters": [splitters]})


def _read_bundle_records(spec: RankingSpec, bundle: pa.RecordBatch) -> np.ndarray:
    return spec.read(bundle["parcels"].flatten().field("content"))


def _partition_within_range(
    spec: RankingSpec, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for bundle in iter_blocks(batch):
        splitters = spec.read(bundle["splitters"].drop_null())
        yield from _partition_records(
            spec, splitters, bundle["bucket"][0].as_py() * _MAX_PARTITIONS, bundle
        )


def _unpack_bundles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for bundle in iter_blocks(batch):
        block_ids, sizes = (
            arrays.to_ragged_lists(bundle[name])[0] for name in ("senders", "sizes")
        )
        buckets = np.full(len(block_ids), bundle["bucket"][0].as_py())
        yield _build_messages(
            block_ids,
            buckets,
            read_int64_column(bundle, "ranks"),
            arrays.lengths_to_offsets(sizes),
        )


def _partition_records(
    spec: RankingSpec, splitters: np.ndarray, first_bucket: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batch):
        block_id = block["block"][0].as_py()
        distinct_records, inverse_indices = np.unique(
            spec.records_of(block), return_inverse=True
        )
        buckets = first_bucket + spec.count_smaller(distinct_records, splitters)
        order = np.argsort(buckets, kind="stable")
        target_buckets, bucket_starts = np.unique(buckets[order], return_index=True)
        yield _build_messages(
            block_id,
            target_buckets,
            distinct_records[order],
            np.append(bucket_starts, len(order)),
        )
        # Send the indices that restore the record order in a negative bucket unique to this block.
        yield _build_messages(
            block_id,
            [-1 - block_id],
            np.argsort(order)[inverse_indices],
            [0, len(inverse_indices)],
        )


def _build_messages(block, buckets, values: np.ndarray, offsets) -> pa.RecordBatch:
    content = arrays.to_binary_column(values, offsets)
    block_ids = np.full(len(content), block)
    return pa.record_batch(
        {"block": block_ids, "bucket": np.asarray(buckets), "content": content}
    )


def _rank_bucket(spec: RankingSpec, parcels: pa.Table) -> pa.Table:
    bucket = parcels["bucket"][0].as_py()
    if bucket < 0:
        return parcels
    records = spec.read(parcels["content"])
    offsets = arrays.to_ragged_bytes(parcels["content"])[1] // spec.width
    ranks = (bucket << 32) + spec.count_smaller(records, records) + 1
    return parcels.set_column(2, "content", arrays.to_binary_column(ranks, offsets))


def _assemble_block_ranks(messages: pa.Table) -> pa.Table:
    messages = messages.sort_by("bucket")
    ranks = read_int64_column(messages[1:], "content")[
        read_int64_column(messages[:1], "content")
    ]
    return pa.table({"block": messages["block"][:1], "ranks": [ranks.tobytes()]})
