"""Tests for the quality classifier: held-out accuracy, label leakage and the FTRL update rule."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from talkmill.llm import queries
from talkmill.llm.quality import (
    FtrlParams,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
    with_edge_case_rows,
)
from tests.support.comparing import collect_dicts, table_rows

LABELS_SCHEMA = "doc_id long, quality int"


def spam(seed: int) -> str:
    # Synthetic spam that has the same structure as prose and differs only in vocabulary.
    return generate_text(seed, 30, vocabulary=12) + " cheap pills online"


@pytest.fixture(scope="module")
def model(spark):
    rows = with_edge_case_rows(
        spam(n) if n % 2 else generate_text(n, 33, vocabulary=100) for n in range(200)
    )
    labels = [(100 + n, 1 - n % 2) for n in range(200)] + [
        (None, 1),
        (104, None),
        (106, 7),
        (9, 0),
    ]
    return train_quality_model(
        make_documents_df(spark, rows), spark.createDataFrame(labels * 2, LABELS_SCHEMA)
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in table_rows(sample_dir, "labels")}
    scored = collect_dicts(queries.quality_scores(spark, sample_dir))
    assert len(scored) == len(table_rows(sample_dir, "documents"))
    for row in scored:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)
    for label in (0, 1):
        held_out = [
            row
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped = labels.quality.bitwiseXOR(queries.held_out().cast("int"))
    labels.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    baseline_model, flipped_model = (
        queries.fit_quality_model(docs, str(path)) for path in (sample_dir, tmp_path)
    )
    assert np.array_equal(baseline_model.weights, flipped_model.weights)


def test_filter_keeps_high_quality_rows_and_preserves_columns(spark, model):
    good_rows = [(n, generate_text(1000 + n, 33, vocabulary=100)) for n in range(20)]
    rows = [*good_rows, good_rows[0], *((50 + n, spam(2000 + n)) for n in range(20))]
    actual = collect_sorted_tuples(
        drop_low_quality(make_documents_df(spark, rows), model)
    )
    assert sorted(actual) == [
        (*row, *CONFLICTING_COLUMNS) for row in (good_rows[0], *good_rows)
    ]


def test_edge_case_rows_get_valid_scores(spark, model):
    rows = with_edge_case_rows([generate_text(1, 200_000), "x" * 100_000])
    scores = [
        row["score"]
        for row in collect_dicts(score_quality(make_documents_df(spark, rows), model))
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)


def test_end_of_long_text_affects_score(model):
    prefix = generate_text(1, 2000, vocabulary=100)
    clean_score, spam_score = model.scores(
        pa.array([prefix, " ".join([prefix, *map(spam, range(3000))])])
    )
    assert spam_score < 0.7 <= clean_score


def test_empty_training_set_yields_scores_of_one_half(spark):
    empty_df = make_documents_df(spark, [])
    model = train_quality_model(
        empty_df, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    assert model.scores(pa.array(["", "some text"])).tolist() == [0.5, 0.5]
    assert score_quality(empty_df, model).isEmpty()


def test_ftrl_update_matches_hand_computed_results():
    learner = FtrlParams(alpha=1, beta=0.5, l1=0.1, l2=1)
    state = np.zeros((2, 3))
    loss = learner.update(state, np.array([0, 1]), np.array([1.0, 0.1]), 1)
    assert loss == pytest.approx(np.log(2))
    assert state == pytest.approx(np.array([[-0.5, -0.05, 0], [0.25, 0.0025, 0]]))
    assert learner.weights(*state) == pytest.approx([0.2, 0, 0])
