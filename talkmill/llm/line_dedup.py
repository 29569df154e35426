"""Deduplicate lines such as menus and footers across documents, using only DataFrame functions.

Text is split on line feeds; null or empty text counts as one empty line. Lines are normalized for
comparison by trimming ASCII whitespace and lowercasing A-Z. A normalized line of at least
`min_chars` code points that appears in at least `min_documents` documents is kept only in the one
with the smallest ID. Rows with the same ID count as one document. Rows with a null ID also count
as one document, which sorts last.

Finding duplicates shuffles only hashes and positions; the text is shuffled once to rebuild the
documents. Counts are partially aggregated before the shuffle, and the join back is eligible for
Spark's skew join optimization, so a line can appear in any fraction of the documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from talkmill.llm.core import documents
from talkmill.llm.core.documents import KEY_COLUMNS
from talkmill.llm.core.tasks import StagingArea, materialize
from talkmill.llm.core.words import WHITESPACE

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def dedup_lines(
    docs: DataFrame, *, min_chars: int = 10, min_documents: int = 2
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_dropped`` per row."""
    rebuilt_df = _rebuild_documents(docs, min_chars, min_documents)
    return rebuilt_df.select("doc_id", documents.text(), "n_lines", "n_dropped")


def drop_repeated_lines(
    docs: DataFrame, *, min_chars: int = 10, min_documents: int = 2
) -> DataFrame:
    """Remove duplicate lines from ``text``, preserving all rows and columns of `docs`."""
    rebuilt_df = _rebuild_documents(docs, min_chars, min_documents)
    return documents.with_updated_lengths(
        documents.from_keyed_rows(rebuilt_df, like=docs)
    )


def _rebuild_documents(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    keyed_df = documents.to_keyed_rows(docs)
    joined_df = keyed_df.join(
        _find_duplicate_line_positions(keyed_df, min_chars, min_documents),
        KEY_COLUMNS,
        "left",
    )
    lines = col("lines")
    dropped_positions = col("dropped")
    retained_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    deduped_text = array_join(transform(retained_positions, lambda i: lines[i]), "\n")
    return joined_df.withColumn("lines", _split_lines()).withColumns(
        {
            "text": when(dropped_positions.isNull(), col("text")).otherwise(
                deduped_text
            ),
            "n_lines": size(lines).cast("long"),
            "n_dropped": coalesce(array_size(dropped_positions), lit(0)).cast("long"),
        }
    )


def _find_duplicate_line_positions(
    keyed_df: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Return `KEY_COLUMNS` and ``dropped`` line positions for documents with lines to remove."""
    trimmed_df = keyed_df.select(
        *KEY_COLUMNS, posexplode(_split_lines()).alias("position", "line")
    ).withColumn("line", btrim("line", lit(WHITESPACE)))
    line_hash = unhex(md5(translate("line", _UPPER, _UPPER.lower()))).alias("line_hash")
    with StagingArea() as staging:
        lines_df = staging.keep(
            trimmed_df.filter(length("line") >= min_chars).select(
                *KEY_COLUMNS, "position", line_hash
            )
        )
        repeated_hashes_df = (
            lines_df.groupBy("line_hash")
            .agg(
                count_distinct("key_id").alias("holders"),
                F.min("key_id").alias("owner"),
            )
            .filter(col("holders") >= min_documents)
        )
        # Staging both sides to files gives each its own shuffle, so Spark can split skewed keys.
        duplicates_df = lines_df.join(
            staging.keep(repeated_hashes_df), "line_hash"
        ).filter("key_id != owner")
        return materialize(
            duplicates_df.groupBy(*KEY_COLUMNS).agg(
                collect_set("position").alias("dropped")
            )
        )


def _split_lines() -> Column:
    return split(documents.text(), "\n", -1)
