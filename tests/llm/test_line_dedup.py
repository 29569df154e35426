"""Tests for line-level deduplication across documents."""

from pyspark.sql.functions import length

from talkmill.llm import expected_sql, queries
from talkmill.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    sort_rows,
    collect_sorted_tuples,
)
from tests.support.comparing import assert_matches_sql

FOOTER = "All prices include tax"


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir)
    assert_matches_sql(result, expected_sql.DEDUPLICATED_LINES, sample_dir)


def test_dedup_lines_matches_hand_computed_results(spark):
    cases = [
        (
            1,
            f"{FOOTER}\nown\n{FOOTER}\nnine char",
            f"{FOOTER}\nown\n{FOOTER}\nnine char",
            4,
            0,
        ),
        (
            2,
            f"first\n \t{FOOTER.upper()}\r\n\nnine char\n",
            "first\n\nnine char\n",
            5,
            1,
        ),
        (3, FOOTER, "", 1, 1),
        (3, FOOTER, "", 1, 1),
        (3, "only under id three", "only under id three", 1, 0),
        (3, "only under id three\nmore", "only under id three\nmore", 2, 0),
        (
            4,
            "ÉÉÉÉÉÉÉÉÉÉ\n😀😀😀😀😀\n" + "😀" * 10,
            "ÉÉÉÉÉÉÉÉÉÉ\n😀😀😀😀😀\n" + "😀" * 10,
            3,
            0,
        ),
        (5, "éééééééééé\n😀😀😀😀😀\n" + "😀" * 10, "éééééééééé\n😀😀😀😀😀", 3, 1),
        (6, None, "", 1, 0),
        (7, "", "", 1, 0),
        (None, f"{FOOTER}\nno id", "no id", 2, 1),
    ]
    result = dedup_lines(make_documents_df(spark, [case[:2] for case in cases]))
    assert collect_sorted_tuples(result) == sort_rows(
        (case[0], *case[2:]) for case in cases
    )


def test_threshold_counts_documents_not_lines(spark):
    docs = make_documents_df(spark, [(1, FOOTER), (2, f"{FOOTER}\n{FOOTER}")])
    assert {row.n_dropped for row in dedup_lines(docs, min_documents=3).collect()} == {
        0
    }


def test_drops_all_duplicate_lines_from_long_document(spark):
    text = "\n".join(f"line number {i}" for i in range(50_000))
    result = dedup_lines(make_documents_df(spark, [(1, text), (2, text + "\nend")]))
    assert collect_sorted_tuples(result) == [
        (1, text, 50_000, 0),
        (2, "end", 50_001, 50_000),
    ]


def test_preserves_other_columns_and_recomputes_n_chars(spark):
    docs = make_documents_df(spark, [(1, FOOTER), (2, f"abc\n{FOOTER}"), (3, None)])
    docs = docs.withColumn("n_chars", length("text"))
    result = drop_repeated_lines(docs)
    assert result.dtypes == docs.dtypes
    expected = [(1, FOOTER, len(FOOTER)), (2, "abc", 3), (3, None, None)]
    assert collect_sorted_tuples(result) == [
        (*row[:2], *CONFLICTING_COLUMNS, row[2]) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()
