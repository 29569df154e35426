"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from talkmill.llm import pii, queries
from talkmill.llm.pii import boosting
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    sort_rows,
    generate_text,
    read_sample_texts,
    collect_sorted_tuples,
    with_edge_case_rows,
)
from tests.support.comparing import collect_dicts


def luhn(text: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", text))]
    checksum = sum(int("0246813579"[d]) if i % 2 else d for i, d in enumerate(digits))
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= sum(map(str.isdigit, text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.+- \n()a_é😀٣",
    "1",
    "25",
    "256",
    "007",
    "b.c",
    "1.2.3.4",
    "4242" * 4,
    "555 0100",
]


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_corpus(spark, seeds: range):
    return make_documents_df(
        spark, [(seed, generate_text(seed, 50)) for seed in seeds] + [(None, None)]
    )


@pytest.fixture(scope="module")
def detector(spark):
    return pii.train_detector(pii.planted_examples(make_corpus(spark, range(400))))


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_rules(text):
    assert pii.Detector().find(pa.array([text])) == [find_reference_spans(text)]


def test_query_keeps_all_base_spans_and_does_not_flag_clean_documents(
    spark, sample_dir
):
    texts = dict(read_sample_texts(sample_dir))
    rows = collect_dicts(queries.pii_spans(spark, sample_dir))
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = find_reference_spans(text := texts[row["doc_id"]])
        serialized = [":".join(map(str, span)) for span in base_spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        kinds = [kind for kind, _, _ in base_spans]
        assert all(row[f"n_{kind}"] == kinds.count(kind) for kind in REFERENCE_RULES)
        added_spans = set(filter(None, row["spans"].split(","))) ^ set(serialized)
        # The base pattern misses a card number right after another number, so it must be added.
        missed_cards = sum(map(luhn, re.findall(r"\b\d{16}\b", text))) - row["n_card"]
        assert (
            len(added_spans)
            == len(re.findall("password=|token = |AKIA", text)) + missed_cards
        )


def test_high_precision_and_recall_on_held_out_examples(spark, detector):
    examples = collect_dicts(
        pii.planted_examples(make_corpus(spark, range(1000, 1100)))
    )
    predictions = detector.find(pa.array([example["text"] for example in examples]))
    expected = {
        (i, *span.values()) for i, row in enumerate(examples) for span in row["spans"]
    }
    spans = {(i, *span) for i, row in enumerate(predictions) for span in row}
    model_spans = {span for span in spans if span[1] not in REFERENCE_RULES}
    assert len(model_spans & expected) >= 0.97 * len(model_spans)
    positions = {(i, start, end) for i, _, start, end in spans}
    assert sum(
        (i, start, end) in positions for i, _, start, end in expected
    ) >= 0.97 * len(expected)


def test_redaction_uses_context_and_checksums(spark, detector):
    cases = {
        "Écrivez 😀 jo.doe@example.com today": "Écrivez 😀 [EMAIL] today",
        "mail 10.0.0.1@example.org now": "mail [EMAIL] now",
        "write to jane dot doe [at] example [dot] org please": "write to [SPELLED_EMAIL] please",
        "Her phone: 2025550143 is new": "Her phone: [LOCAL_PHONE] is new",
        "Your order number 2025550143 has left": None,
        "He was born 12/05/1984 in a village": "He was born [BIRTH_DATE] in a village",
        "It was published 12/05/1984 in a paper": None,
        "pay 4242 4242 4242 4242 12/29 now": "pay [GROUPED_CARD] 12/29 now",
        "send it to DE89 3704 0044 0532 0130 00 soon": "send it to [BANK_ACCOUNT] soon",
        "with password=9f8e7d6c5b4a39281706 set": "with password=[SECRET] set",
        "in commit 9f8e7d6c5b4a39281706 we fixed it": None,
        "from 2001:db8:85a3::8a2e:370:7334 at 12:30:45": "from [IPV6] at 12:30:45",
        "Version 2.0 of 1999 cost 300 in all": None,
        "": None,
        None: None,
    }
    rows = list(enumerate(cases))
    expected = [
        (doc_id, cases[text] or text, *CONFLICTING_COLUMNS) for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        pii.redact(make_documents_df(spark, rows), detector)
    ) == sort_rows(expected)


def test_secrets_are_fully_redacted_regardless_of_length_or_digits(spark, detector):
    cases = {
        "with password=correcthorse set": "with password=[SECRET] set",
        "DB_PASSWORD=abc": "DB_PASSWORD=[SECRET]",
        '{"password": "correct horse battery"}': '{"password": "[SECRET]"}',
        f"the token = {'aB3x' * 100} here": "the token = [SECRET] here",
        f"the token = {'aBcx' * 20}7 here": "the token = [SECRET] here",
        f"token={'aB3x' * 9}.{'Qr7z' * 5000}.{'k9Lm' * 9}": "token=[SECRET]",
        f"as Bearer {'aB3x' * 200} today": "as Bearer [SECRET] today",
        f"checksum {'9f8e' * 100} matches": None,
        "colour=turquoise, and the password expires": None,
    }
    rows = list(enumerate(cases))
    expected = [
        (doc_id, cases[text] or text, *CONFLICTING_COLUMNS) for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        pii.redact(make_documents_df(spark, rows), detector)
    ) == sort_rows(expected)


def test_handles_edge_case_rows_and_quadratic_backtracking_inputs(spark, detector):
    pathological_texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "+1" + "(" * 300_000,
        "0" * 5000 + ".1.1.1",
    ]
    rows = with_edge_case_rows(
        [*pathological_texts, generate_text(1, 50_000) + " end@example.com"]
    )
    results = collect_dicts(
        pii.find_personal_data(make_documents_df(spark, rows), detector)
    )
    assert len(results) == len(rows)
    kinds = {(row["doc_id"], span["kind"]) for row in results for span in row["spans"]}
    assert kinds == {(103, "ip"), (None, "ip"), (104, "email")}


def test_empty_input_yields_rule_only_detector_and_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    detector = pii.train_detector(pii.planted_examples(empty_df))
    assert detector.trees is None and pii.redact(empty_df, detector).isEmpty()


def test_trees_learn_feature_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(10, size=(4000, 3)).astype(float)
    labels = (features[:, 0] > 3) ^ (features[:, 1] > 6)
    trees = boosting.fit_trees(features[:2000], labels[:2000], depth=2)
    assert np.array_equal(trees.margins(features[2000:]) > 0, labels[2000:])

    margins = rng.normal(size=50_000) * 4
    probabilities = boosting.sigmoid(margins / 2 - 1)
    outcomes = rng.random(len(margins)) < probabilities
    assert boosting.fit_platt(margins, outcomes) == pytest.approx((0.5, -1), abs=0.05)
    threshold = boosting.find_precision_threshold(probabilities, outcomes, 0.9)
    assert outcomes[probabilities >= threshold].mean() == pytest.approx(0.9, abs=0.01)
