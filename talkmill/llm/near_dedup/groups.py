"""Assign documents to near-duplicate groups.

Each document is represented by its set of word shingles, after splitting on ASCII whitespace and
lowercasing A-Z. A document shorter than the shingle size produces a single shingle. A document
with null text or no words has an empty set and matches nothing.

1. Collapse documents with identical shingle sets into one node before any other shuffle.
2. Treat nodes that share an LSH band key as candidates, and cluster those whose packed signatures
   indicate a possible match. This step shuffles signatures only.
3. Shuffle the full shingle sets of clustered nodes once and verify the matches against them.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    struct,
)

from talkmill.llm.core import arrays, documents
from talkmill.llm.core.documents import KEY_COLUMNS
from talkmill.llm.core.tasks import StagingArea, map_batches, materialize
from talkmill.llm.near_dedup.linking import find_connected_components
from talkmill.llm.near_dedup.minhash import MinHash

TILE_ROWS = 4096
# When tiling full shingle sets, this many shingles count as one row to bound memory per tile.
_SHINGLES_PER_ROW = 256

# Two independent 64-bit sums of shingle hashes that together fingerprint a set.
_SET_HASH_COLUMNS = ["set_a", "set_b"]
_SKETCH_SCHEMA = (
    "key_id long, key_hash long, doc_id long, set_a long, set_b long, n_shingles long, "
    "signature binary, bands array<long>"
)
_SHINGLE_SET_SCHEMA = (
    "group long, node long, n_shingles long, signature binary, shingles binary"
)


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), *, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ID in the document's connected component, and ``kept`` is true
    if that is the document's own ID. Null IDs sort last. Identical rows get the same result.
    `tile_rows` bounds the work per task and does not affect the output.
    """
    return _assign_duplicate_groups(
        documents.to_keyed_rows(docs), minhash, tile_rows
    ).select(
        "doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        col("doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), *, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Keep exactly one copy of the row with the smallest ID in each group, with all columns."""
    keyed_df = documents.to_keyed_rows(docs)
    canonical_df = (
        _assign_duplicate_groups(keyed_df, minhash, tile_rows)
        .filter(_row_identity() == col("keeper"))
        .select(*KEY_COLUMNS)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy(col("rest").cast("string"))
    )
    deduped_df = keyed_df.withColumn("copy", row_number).filter("copy = 1")
    return documents.from_keyed_rows(
        deduped_df.join(canonical_df.distinct(), KEY_COLUMNS, "left_semi"), like=docs
    )


def _row_identity() -> Column:
    return struct(*KEY_COLUMNS, "doc_id")


def _assign_duplicate_groups(
    keyed_df: DataFrame, minhash: MinHash, tile_rows: int
) -> DataFrame:
    """Return `KEY_COLUMNS`, ``doc_id``, ``n_shingles`` and ``keeper`` for each row.

    ``keeper`` identifies the group's canonical row, which is the one with the smallest key.
    """
    texts_df = keyed_df.select(*KEY_COLUMNS, documents.doc_id(), documents.text())
    with StagingArea() as staging:
        sketches_df = staging.keep(
            map_batches(texts_df, partial(_compute_sketches, minhash), _SKETCH_SCHEMA)
        )
        sketch_aggs = [
            first(name).alias(name) for name in ("n_shingles", "signature", "bands")
        ]
        nodes_df = staging.keep(
            sketches_df.filter("n_shingles > 0")
            .groupBy(*_SET_HASH_COLUMNS)
            .agg(F.min(_row_identity()).alias("first"), *sketch_aggs)
            .withColumn("node", monotonically_increasing_id())
        )
        candidates_df = staging.keep(_band_members(nodes_df, staging))
        clusters_df = find_connected_components(
            candidates_df, minhash.plausible, tile_rows
        )
        shingle_sets_df = staging.keep(
            _cluster_members(clusters_df, nodes_df, texts_df, minhash)
        )
        components_df = find_connected_components(
            shingle_sets_df, minhash.confirmed, tile_rows
        )

        labelled_df = staging.keep(
            nodes_df.join(components_df, "node", "left").select(
                *_SET_HASH_COLUMNS,
                "first",
                coalesce("component", "node").alias("component")
            )
        )
        canonical_df = staging.keep(
            labelled_df.groupBy("component").agg(F.min("first").alias("keeper"))
        )
        return materialize(
            sketches_df.join(
                labelled_df.join(canonical_df, "component"), _SET_HASH_COLUMNS, "left"
            ).select(
                *KEY_COLUMNS,
                "doc_id",
                "n_shingles",
                coalesce("keeper", _row_identity()).alias("keeper")
            )
        )


def _band_members(nodes_df: DataFrame, staging: StagingArea) -> DataFrame:
    """Return the nodes and signatures in each LSH bucket that has more than one member."""
    bands_df = nodes_df.select("node", explode("bands").alias("group"))
    shared_buckets_df = staging.keep(
        bands_df.groupBy("group").count().filter("count > 1").select("group")
    )
    signatures_df = nodes_df.select(
        "node", "n_shingles", "signature", lit(1).alias("weight")
    )
    return bands_df.join(shared_buckets_df, "group", "left_semi").join(
        signatures_df, "node"
    )


def _cluster_members(
    clusters_df: DataFrame, nodes_df: DataFrame, texts_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the nodes in each cluster with their full shingle sets."""
    roots_df = clusters_df.select(
        col("component").alias("node"), "component"
    ).distinct()
    clustered_df = clusters_df.unionByName(roots_df).join(nodes_df, "node")
    clustered_df = clustered_df.selectExpr(
        "component AS group", "node", "n_shingles", "signature", "first.*"
    )
    node_texts_df = clustered_df.join(texts_df, KEY_COLUMNS).dropDuplicates(KEY_COLUMNS)
    node_texts_df = node_texts_df.select(
        "group", "node", "n_shingles", "signature", "text"
    )
    members_df = map_batches(
        node_texts_df, partial(_compute_shingle_sets, minhash), _SHINGLE_SET_SCHEMA
    )
    return members_df.withColumn("weight", ceil(col("n_shingles") / _SHINGLES_PER_ROW))


def _compute_sketches(minhash: MinHash, batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes, offsets = minhash.shingle_sets(batch["text"])
    minima = minhash.minima(hashes, offsets)
    signatures = minhash.signatures(minima)
    bands = minhash.band_keys(minima)
    row_offsets = np.arange(len(batch) + 1)
    return pa.record_batch(
        {
            **{name: batch[name] for name in (*KEY_COLUMNS, "doc_id")},
            "set_a": arrays.reduce_rows(np.add, hashes, offsets).view(np.int64),
            "set_b": arrays.reduce_rows(np.add, arrays.mix64(hashes), offsets).view(
                np.int64
            ),
            "n_shingles": np.diff(offsets),
            "signature": arrays.to_binary_column(
                signatures, row_offsets * signatures.shape[1]
            ),
            "bands": arrays.to_list_column(bands.ravel(), row_offsets * bands.shape[1]),
        }
    )


def _compute_shingle_sets(minhash: MinHash, batch: pa.RecordBatch) -> pa.RecordBatch:
    shingle_sets = arrays.to_binary_column(*minhash.shingle_sets(batch["text"]))
    return batch.drop_columns("text").append_column("shingles", shingle_sets)
