"""Run each corpus operator on a data folder's full tables, returning hashes instead of text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from talkmill.llm import pii, quality
from talkmill.llm.licenses import scan_licenses
from talkmill.llm.licenses.templates import CATEGORIES
from talkmill.llm.line_dedup import dedup_lines
from talkmill.llm.near_dedup import near_duplicate_groups
from talkmill.llm.near_dedup.minhash import MinHash
from talkmill.llm.packing import pack_by_retrieval
from talkmill.llm.pii.spans import BASE_KINDS
from talkmill.llm.search import build_index, exact_top_k
from talkmill.llm.sentence_pieces import encode_pieces
from talkmill.llm.suffix_dedup import remove_repeats


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment's position and checksum."""
    return pack_by_retrieval(read_table(spark, folder, "documents")).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "score"),
    )


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = encode_pieces(read_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_ids"), "round_trip", "ids"
    )


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbours by integer inner product for each vector id divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return exact_top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return per-document counts and an output hash."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base span counts and hash, plus all spans serialised as a string."""
    docs = read_table(spark, folder, "documents")
    detected = pii.find_personal_data(
        docs, pii.train_detector(pii.planted_examples(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detected.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    docs = read_table(spark, folder, "documents")
    return near_duplicate_groups(docs, MinHash(shingle_words=3, percent=85))


def held_out() -> Column:
    """Return a predicate matching the 25% of ids held out from quality model training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_quality_model(docs: DataFrame, folder: str) -> quality.QualityModel:
    """Train a quality model on `docs` using the folder's ``labels``, excluding held-out ids."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return quality.train_quality_model(docs, labels.filter(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out."""
    docs = read_table(spark, folder, "documents")
    scores = quality.score_quality(docs, fit_quality_model(docs, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses, strictest category and match positions."""
    strictest_first = lit(list(reversed(CATEGORIES)))
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        array_sort(array_distinct("matches.license")).alias("licenses"),
        get(array_intersect(strictest_first, "matches.category"), 0).alias("category"),
        "matches",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    return dedup_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for each vector id divisible by 20.

    Probes the fewest partitions needed to reach 0.95 recall against brute-force search on a sample
    of the queries. ``probes`` and ``measured_recall`` report the selected count and its recall.
    """
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter("vec_id % 20 = 0")
    index = build_index(vectors)
    recalls = index.recall_by_probes(queries, k=20).tolist()
    probes, recall = next(
        pair for pair in enumerate(recalls, start=1) if pair[1] >= 0.95
    )
    neighbours = index.search(queries, k=20, probes=probes)
    return neighbours.withColumns(
        {"probes": lit(probes), "measured_recall": lit(recall)}
    )
