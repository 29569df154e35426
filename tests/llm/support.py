"""Small corpora and helpers for testing the corpus operators."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.comparing import table_rows

# Synthetic texts that tend to break tokenisers and offsets.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\v\f ",
    "a",
    "\0\0\0 zero\0bytes",
    "  Two  spaces,   three\n\nand a paragraph. \n",
    "Ünïcödé ÀB é 日本語のテキスト 😀😀  no break\u0085",
    "it's we'll 3.14, 1,000.5 x.y <|endoftext|> <s> [CLS]",
]

# Names that could collide with the operators' own columns.
CONFLICTING_COLUMNS = (
    "key_id key_hash rest lines dropped position line score predicted label shard spans copy node "
    "group component kept n_lines row rank partition ids low block"
).split() + ["with.dot", "back`tick"]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, with extra columns to catch name collisions."""
    return _make_df(
        spark, rows, {"doc_id": pa.int64(), "text": pa.string()}, num_partitions
    )


def make_vectors_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (vec_id, embedding) DataFrame, with extra columns to catch name collisions."""
    return _make_df(
        spark, rows, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}, 3
    )


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Number `texts` from 100, then add edge-case texts, duplicate rows and ids, and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=100))
    return [
        *rows,
        rows[0],
        (rows[1][0], rows[2][1]),
        (None, rows[3][1]),
        (None, None),
        (-5, "x y"),
    ]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate seeded random text from synthetic words of two to four syllables."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(num_words))


def word(number: int) -> str:
    return "".join(
        "ba de ki lo mu na po ri su te".split()[int(digit)] for digit in f"{number:02}"
    )


def read_sample_texts(data_dir: str) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in table_rows(data_dir, "documents")]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def sort_rows(rows: Iterable) -> list:
    return sorted(rows, key=repr)


def _make_df(spark: SparkSession, rows, fields: dict, num_partitions: int) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .select("*", *extra_columns)
    )
