"""Tests for b-bit MinHash grouping against exact all-pairs Jaccard similarity."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from talkmill.llm import expected_sql, queries
from talkmill.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from talkmill.llm.near_dedup.minhash import MinHash
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_edge_case_rows,
    word,
)
from tests.support.comparing import assert_matches_sql


def shingle_set(text: str | None, size: int) -> set:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_near_duplicates(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    sets = [shingle_set(text, shingle_size) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    results = []
    for (doc_id, _), shingles, label in zip(rows, sets, labels):
        ids = [
            row[0]
            for row, other in zip(rows, labels)
            if other == label and row[0] is not None
        ]
        min_id = min(ids, default=None)
        results.append((doc_id, len(shingles), min_id, doc_id == min_id))
    return sort_rows(results)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = word(rng.randrange(10**6))
    return " ".join(words)


def numbered(start: int, stop: int) -> str:
    return " ".join(map(word, range(start, stop)))


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.near_duplicates(spark, sample_dir)
    assert_matches_sql(result, expected_sql.SHINGLE_COMPONENTS, sample_dir)


@pytest.mark.parametrize("tile_rows", [4096, 16])
def test_groups_match_brute_force_even_when_exceeding_tile_size(spark, tile_rows):
    variants = [
        apply_random_edits(generate_text(1, 100), 1 + seed % 3, seed)
        for seed in range(90)
    ]
    chain = [numbered(start, start + 100) for start in range(0, 140, 7)]
    long_duplicates = [
        generate_text(2, 30_000),
        apply_random_edits(generate_text(2, 30_000), 50, 0),
    ]
    short_texts = [
        "one",
        "ONE ",
        "one two",
        "one\ttwo",
        "two one",
        "É",
        "é",
        "a a a a",
        "a a a",
    ]
    rows = with_edge_case_rows(
        [
            *variants,
            *chain,
            *long_duplicates,
            *short_texts,
            *[generate_text(3, 40)] * 60,
        ]
    )
    result = near_duplicate_groups(
        make_documents_df(spark, rows), MinHash(3, 85), tile_rows=tile_rows
    )
    assert collect_sorted_tuples(result) == brute_force_near_duplicates(rows, 3, 85)


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    rows = [
        *[(1, numbered(0, 104))] * 2,
        (2, numbered(0, 84)),
        (3, numbered(200, 304)),
        (4, numbered(200, 283)),
        (None, numbered(200, 283)),
        (5, None),
        (6, ""),
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert collect_sorted_tuples(deduped_df) == [
        (*rows[i], *CONFLICTING_COLUMNS) for i in (0, 3, 4, 6, 7)
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_jaccard_estimate_is_unbiased_and_within_theoretical_variance(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    starts = range(0, 200_000, 1000)
    signatures = []
    for shift in (0, 200 - shared):
        texts = pa.array(
            [numbered(start + shift, start + shift + 200) for start in starts]
        )
        signatures.append(
            minhash.signatures(minhash.minima(*minhash.shingle_sets(texts)))
        )
    assert signatures[0].nbytes == len(starts) * 256 * bits // 8
    estimates = minhash.estimate(*signatures)
    jaccard = shared / (400 - shared)
    p_collision = 2.0**-bits
    p_match = p_collision + (1 - p_collision) * jaccard
    assert estimates.mean() == pytest.approx(jaccard, abs=0.015)
    assert estimates.std() < 1.25 * np.sqrt(p_match * (1 - p_match) / 256) / (
        1 - p_collision
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
