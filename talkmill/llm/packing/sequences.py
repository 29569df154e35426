"""Fill training windows greedily with the BM25 neighbours of a seed document.

The first pass computes corpus statistics. The second shuffles each text to its shard and indexes
it. All shards are then searched for batches of seeds, and the driver assigns placements using only
ids, lengths and hits. The final pass re-tokenises the shards and slices out the pieces, since
storing the tokens would take more disk than the texts. A single-shard corpus is packed in one task.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from talkmill.llm.core import arrays, documents
from talkmill.llm.core.segments import read_tokenizer
from talkmill.llm.core.tasks import StagingArea, map_groups, materialize
from talkmill.llm.packing import bm25
from talkmill.llm.packing.lanes import Lanes
from talkmill.llm.packing.search import SMALL_ROW_GROUP_OPTIONS, CorpusSearch
from talkmill.llm.packing.token_ids import token_ids
from talkmill.runtime import session_settings

WINDOW = 1024

# Up to this many rows per id may share a shard; above that, duplicates are numbered for salting.
_SMALL_ROW_COUNT = 4
_COPIES_PER_RUN = 2**14
_PLACEMENTS_PER_BATCH = 2**17

# Prevents Spark from converting each placement table to rows and embedding them in the query plan.
_NO_LOCAL_RELATION_CONF = {"spark.sql.execution.arrow.localRelationThreshold": "0"}

_PLACEMENT_DTYPE = np.dtype("i8, i8, i8, i8, i8, f8")
_INDEX_SCHEMA = (
    "key long, doc_id long, origin long, doc_tokens long, terms binary, weights binary"
)
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "score double, ids binary"
)


def pack_by_retrieval(
    docs: DataFrame,
    *,
    tokenizer_path: str | None = None,
    window: int = WINDOW,
    separator_id: int = 0,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Split all documents into pieces and pack them into sequences of at most `window` tokens.

    A document's tokens are the ids of its text followed by `separator_id`; a null or empty text has
    only the separator. The tokenizer defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. Each
    token belongs to exactly one piece, and total padding is less than one window per shard.

    Each neighbour is its seed's best match among all documents not yet fully placed, so the cost is
    quadratic in corpus size. Ties go to the lower id, and duplicate rows are each packed once. A
    shard holds about `shard_bytes` of text, and its task needs roughly 40 times that in memory.
    Duplicate texts are spread across shards, even if they share an id.

    Returns one row per piece: ``doc_id``; ``start``, ``length`` and ``doc_tokens``, in document
    tokens; ``sequence_id`` (unique, not consecutive) and the ``offset`` in that sequence; the BM25
    ``score`` it was retrieved with, or null for a seed; and its ``ids`` as little-endian uint32.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    tokenizer = read_tokenizer(docs.sparkSession, tokenizer_path, "byte_bpe_50k.json")
    texts_df = documents.select_texts(docs)
    statistics = bm25.compute_corpus_statistics(texts_df)
    assign_shards = partial(bm25.shards_of, statistics.route_offsets, shard_bytes)

    @arrow_udf("long")
    def shard_udf(batch: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(assign_shards(batch, salts))

    routed_df = _add_salt(texts_df).withColumn("origin", shard_udf("text", "salt"))
    num_shards = -(-int(statistics.route_offsets[-1]) // shard_bytes)
    # Spread similar texts across shards: search is fastest when all tasks see the same document mix.
    shifted_shard = pmod(col("origin") + col("shift"), lit(max(num_shards, 1)))
    sharded_df = routed_df.select(
        "doc_id", "text", "origin", shifted_shard.alias("shard")
    )
    if num_shards <= 1:
        pack_shard = partial(_pack_shard, tokenizer, statistics, window, separator_id)
        return map_groups(sharded_df, ["shard"], pack_shard, _PIECES_SCHEMA)
    index_shard = partial(_index_shard, tokenizer, statistics, separator_id)
    with StagingArea() as stages:
        with session_settings(docs.sparkSession, SMALL_ROW_GROUP_OPTIONS):
            index_df = stages.keep(
                map_groups(sharded_df, ["shard"], index_shard, _INDEX_SCHEMA)
            )
        placements_df = _places(index_df, statistics, window, num_shards, stages)
    cogrouped = sharded_df.groupBy("shard").cogroup(placements_df.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard, placements: _slice_documents(
            tokenizer, separator_id, shard, placements
        ),
        _PIECES_SCHEMA,
    )


def padded_sequences(
    pieces: DataFrame, *, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Build one training row per ``sequence_id``, with its ``ids`` and unpadded ``n_tokens``.

    Sequences are padded to `window`, except those whose length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids")
    )
    padded_ids = rpad("ids", 4 * window, lit(pad_id.to_bytes(4, "little")))
    needs_padding = bit_count("n_tokens") > 1
    return sequences_df.withColumn(
        "ids", when(needs_padding, padded_ids).otherwise(col("ids"))
    )


def fill_windows(
    lengths: list[int], score_fn: Callable[[int], np.ndarray], window: int
) -> Iterator[tuple[int, int, int, int, int, float]]:
    """Yield (document, start, length, sequence, offset, score) until all documents are placed.

    Each window starts with its seed, followed by the seed's highest-scoring unplaced neighbours.
    Any overflow from the last document seeds the next window.
    """
    is_unplaced = np.ones(len(lengths), bool)
    seed, scores = 0, np.zeros(len(lengths))
    sequence = offset = 0
    for _ in lengths:
        if scores is None:
            scores = score_fn(seed)
        doc_index = int(np.argmax(np.where(is_unplaced, scores, -1)))
        is_unplaced[doc_index], score, start = False, scores[doc_index], 0
        while start < lengths[doc_index]:
            if not offset:
                seed, scores, score = doc_index, None, np.nan
            length = min(lengths[doc_index] - start, window - offset)
            yield doc_index, start, length, sequence, offset, score
            start += length
            sequence, offset = divmod(sequence * window + offset + length, window)


def _add_salt(texts_df: DataFrame) -> DataFrame:
    """Add a ``salt`` that few rows share and that is deterministic across task retries.

    Duplicate rows of a frequent id are counted, then repartitioned and re-expanded with sequence
    numbers. ``shift`` is a per-id shard offset. It is zero for frequent ids, which could otherwise
    cause skew.
    """
    salt = xxhash64("doc_id", "text")
    default_columns = {"salt": salt, "shift": F.hash("doc_id")}
    id_counts_df = texts_df.groupBy(col("doc_id").alias("frequent_id")).count()
    frequent_ids_df = materialize(
        id_counts_df.where(col("count") > _SMALL_ROW_COUNT).drop("count")
    )
    if frequent_ids_df.isEmpty():
        return texts_df.withColumns(default_columns)
    join_condition = expr("doc_id <=> frequent_id")
    last_copy = col("count") - 1
    run_start = col("run")
    salted_copies_df = (
        texts_df.join(frequent_ids_df, join_condition, "semi")
        .groupBy("doc_id", "text")
        .count()
        .withColumn("run", explode(F.sequence(lit(0), last_copy, lit(_COPIES_PER_RUN))))
        .repartition(
            texts_df.sparkSession.sparkContext.defaultParallelism, salt, run_start
        )
        .withColumn(
            "copy",
            explode(
                F.sequence(run_start, least(run_start + _COPIES_PER_RUN - 1, last_copy))
            ),
        )
        .select(
            "doc_id",
            "text",
            xxhash64(salt, "copy").alias("salt"),
            lit(0).alias("shift"),
        )
    )
    return (
        texts_df.join(frequent_ids_df, join_condition, "anti")
        .withColumns(default_columns)
        .union(salted_copies_df)
    )


def _places(
    index_df: DataFrame,
    statistics: bm25.CorpusStatistics,
    window: int,
    num_shards: int,
    stages: StagingArea,
) -> DataFrame:
    """Compute each piece's placement, with its document's ``shard`` and ``row`` in that shard."""
    keys, doc_tokens, term_counts = _collect_document_index(index_df)
    search = CorpusSearch(index_df, keys, term_counts, statistics.idf)

    def find_top_hits(
        seeds: list[int], is_unplaced: np.ndarray, depth: int
    ) -> tuple[np.ndarray, ...]:
        # Every future seed is either a current seed or still unplaced.
        needed = is_unplaced.copy()
        needed[seeds] = True
        search.narrow(needed, stages)
        return search.best(seeds, is_unplaced, depth)

    pieces = Lanes(doc_tokens, window, num_shards).fill(find_top_hits)
    placement_dfs = []
    while len(
        batch := np.fromiter(islice(pieces, _PLACEMENTS_PER_BATCH), _PLACEMENT_DTYPE)
    ):
        rows, *int_columns, scores = (batch[name] for name in _PLACEMENT_DTYPE.names)
        table = pa.table(
            [
                *np.divmod(keys[rows], 2**32),
                *int_columns,
                pa.array(scores, from_pandas=True),
            ],
            ["shard", "row", "start", "length", "sequence_id", "offset", "score"],
        )
        with session_settings(index_df.sparkSession, _NO_LOCAL_RELATION_CONF):
            placement_dfs.append(
                materialize(index_df.sparkSession.createDataFrame(table))
            )
    return reduce(DataFrame.union, placement_dfs)


def _collect_document_index(index_df: DataFrame) -> list[np.ndarray]:
    """Collect each document's key, token count and term count, sorted by document id."""
    term_count = expr("int(length(terms) / 4) AS size")
    metadata = index_df.select(
        "doc_id", "origin", "key", "doc_tokens", term_count
    ).toArrow()
    metadata = metadata.sort_by(
        [(name, "ascending") for name in ("doc_id", "origin", "key")]
    )
    return [arrays.numbers(metadata[name]) for name in ("key", "doc_tokens", "size")]


def _tokenise_shard(
    tokenizer: bytes, separator_id: int, shard: pa.Table
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the sorted shard and its documents' token ids as a ragged array."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids, offsets = token_ids(tokenizer).encode(arrays.whole(shard["text"]))
    ids = np.insert(ids, offsets[1:], separator_id).astype("<u4")
    return shard, ids, offsets + np.arange(len(offsets))


def _index_shard(
    tokenizer: bytes,
    statistics: bm25.CorpusStatistics,
    separator_id: int,
    shard: pa.Table,
) -> pa.Table:
    shard, _, offsets = _tokenise_shard(tokenizer, separator_id, shard)
    terms, doc_indices, weights = bm25.build_postings(
        arrays.whole(shard["text"]), statistics
    )
    order = np.argsort(doc_indices, kind="stable")
    term_offsets = arrays.lengths_to_offsets(
        np.bincount(doc_indices, minlength=len(shard))
    )
    index = pa.table(
        {
            "key": shard["shard"][0].as_py() << 32 | np.arange(len(shard)),
            "doc_id": shard["doc_id"],
            "origin": shard["origin"],
            "doc_tokens": np.diff(offsets),
            "terms": arrays.to_binary_column(terms[order].astype("<i4"), term_offsets),
            "weights": arrays.to_binary_column(
                weights[order].astype("<f4"), term_offsets
            ),
        }
    )
    # Randomise row order: similar texts often have nearby ids and would be scanned in one burst.
    return index.take(np.random.default_rng(0).permutation(len(index)))


def _slice_documents(
    tokenizer: bytes, separator_id: int, shard: pa.Table, placements: pa.Table
) -> pa.Table:
    shard, ids, offsets = _tokenise_shard(tokenizer, separator_id, shard)
    rows, starts, lengths = (
        arrays.numbers(placements[name]) for name in ("row", "start", "length")
    )
    packed_ids = ids[arrays.ranges(offsets[rows] + starts, lengths)]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": np.diff(offsets)[rows],
            **{name: placements[name] for name in ("sequence_id", "offset", "score")},
            "ids": arrays.to_binary_column(
                packed_ids, arrays.lengths_to_offsets(lengths)
            ),
        }
    )


def _pack_shard(
    tokenizer: bytes,
    statistics: bm25.CorpusStatistics,
    window: int,
    separator_id: int,
    shard: pa.Table,
) -> pa.Table:
    shard, ids, offsets = _tokenise_shard(tokenizer, separator_id, shard)
    texts = arrays.whole(shard["text"])
    doc_tokens = np.diff(offsets)

    pieces = fill_windows(
        doc_tokens.tolist(), bm25.ShardIndex(texts, statistics).scores, window
    )
    rows, starts, lengths, sequence_ids, sequence_offsets, scores = map(
        np.array, zip(*pieces)
    )
    packed_ids = np.concatenate(
        [ids[offsets[row] : offsets[row + 1]] for row in rows[starts == 0]]
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[rows],
            "sequence_id": shard["shard"][0].as_py() << 32 | sequence_ids,
            "offset": sequence_offsets,
            "score": pa.array(scores, from_pandas=True),
            "ids": arrays.to_binary_column(
                packed_ids, arrays.lengths_to_offsets(lengths)
            ),
        }
    )
