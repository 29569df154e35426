"""Tests for patience alignment and the license scanner built on it."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from talkmill.llm import queries
from talkmill.llm.licenses import TEMPLATES, Template, bodies, scan_licenses
from talkmill.llm.licenses.patience import align, longest_increasing_subsequence
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_texts,
    with_edge_case_rows,
)
from tests.support.comparing import collect_dicts

WORDS = st.lists(st.integers(0, 6), max_size=20)
MIT = TEMPLATES[0].text


def get_license_matches(spark, texts: list, *templates) -> list[list[tuple]]:
    """Return a list of (license, coverage, matched substring) tuples for each text."""
    rows = collect_dicts(
        scan_licenses(make_documents_df(spark, enumerate(texts)), *templates).orderBy(
            "doc_id"
        )
    )
    return [
        [
            (m["license"], m["coverage"], text[m["start"] : m["end"]])
            for m in row["matches"]
        ]
        for row, text in zip(rows, texts, strict=True)
    ]


@given(WORDS, WORDS)
def test_alignment_pairs_equal_words_in_order_and_is_maximal(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    for (i, j), (next_i, next_j) in pairwise(
        [(-1, -1), *pairs, (len(text), len(template))]
    ):
        assert i < next_i and j < next_j
        assert not set(text[i + 1 : next_i]) & set(template[j + 1 : next_j])
    assert len(align(text, text)) == len(text)


@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_length_matches_brute_force(values):
    subsequences = (seq for size in range(8) for seq in combinations(values, size))
    max_length = max(len(seq) for seq in subsequences if list(seq) == sorted(seq))
    assert len(longest_increasing_subsequence(list(enumerate(values)))) == max_length


def test_alignment_anchors_on_unique_words_first():
    assert align("aaaX", "Xaaa") == [(3, 0)]
    assert align("XabaYb", "XbYcb") == [(0, 0), (2, 1), (4, 2), (5, 4)]


def test_each_template_matches_only_its_own_license(spark):
    texts = [template.text.replace("{", "").replace("}", "") for template in TEMPLATES]
    results = get_license_matches(
        spark, [f"Ünï 😀 the of\n{text}\nto the end" for text in texts]
    )
    for matches, text, template in zip(results, texts, TEMPLATES):
        assert matches == [(template.license, 1, text.rstrip("."))]


def test_edited_texts_match_but_fragments_and_shuffled_words_do_not(spark):
    edited = (
        MIT.upper()
        .replace("FREE OF CHARGE", "AT NO COST AT ALL")
        .replace("\n", "\n * ")
    )
    texts = [
        edited,
        MIT[: len(MIT) // 2],
        " ".join(sorted(MIT.split())),
        "Licensed under the XYZ license, said the MIT.",
        "Released under the MIT License. Photos: CC BY-NC-ND 4.0, all rights reserved",
    ]
    reworded, truncated, shuffled, unrelated, multiple = get_license_matches(
        spark, texts
    )
    assert reworded == [("MIT", pytest.approx(0.96, abs=0.01), edited[:-1])]
    assert truncated == shuffled == unrelated == []
    assert [match[0] for match in multiple] == [
        "MIT",
        "CC-BY-NC-ND-4.0",
        "All-Rights-Reserved",
    ]


def test_match_includes_full_disclaimer(spark):
    full_text = f"""{MIT}
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"""
    assert get_license_matches(spark, [f"{full_text}. More words"]) == [
        [("MIT", 1, full_text)]
    ]


def test_license_bodies_match_without_notice_even_if_edited_or_adjacent(spark):
    apache = bodies.APACHE_2
    gpl = bodies.GPL_3.replace("{", "").replace("}", "")
    # Synthetic edit, not a real license variant.
    edited = gpl.replace(" you ", " they all ")
    single, multiple = get_license_matches(
        spark, [apache, f"{apache} and the {edited} of the {apache}"]
    )
    assert single == [("Apache-2.0", 1, apache)]
    assert multiple == [
        *single,
        ("GPL-3.0", pytest.approx(0.98, abs=0.01), edited),
        *single,
    ]


def test_supports_custom_templates(spark):
    custom_templates = [Template("House", "restricted", "for {staff} eyes only please")]
    texts = ["For staff eyes only.", "for your eyes only please, staff"]
    assert get_license_matches(spark, texts, custom_templates) == [
        [("House", 0.8, "For staff eyes only")],
        [],
    ]


def test_query_finds_exactly_the_notices_in_sample_data(spark, sample_dir):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    texts = dict(read_sample_texts(sample_dir))
    for row in collect_dicts(queries.license_matches(spark, sample_dir)):
        text = texts.pop(row["doc_id"])
        assert row["licenses"] == [
            name for name, notice in notices.items() if notice in text
        ]
        assert (row["category"] is None) == (not row["licenses"])
    assert not texts


def test_handles_edge_case_rows_long_texts_and_empty_input(spark):
    notice = " All rights reserved"
    rows = with_edge_case_rows([generate_text(1, 100_000) + notice, notice * 3000])
    results = collect_dicts(scan_licenses(make_documents_df(spark, rows)))
    assert sorted(len(row["matches"]) for row in results) == [0] * (len(rows) - 3) + [
        1,
        1,
        3000,
    ]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
