"""Tests for the ML models, evaluated on held-out dates. Inline messages are synthetic."""

import random
from collections import Counter
from datetime import date

import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.sql.functions import expr

from talkmill.functions.intents import MISS_INTENTS
from talkmill.learning import queries
from talkmill.learning.messages import build_term_feature_stages, with_terms
from talkmill.learning.topics import UNASSIGNED_TOPIC, assign_topics
from talkmill.learning.training import MODELS, train_and_evaluate
from talkmill.sources.dataset import Dataset
from talkmill.sql_parts import valid_rows
from tests.support.comparing import (
    assert_rows,
    collect_dicts,
    query_duckdb_rows,
    table_rows,
)
from tests.support.frames import make_df, make_log

SPLIT_DATE = queries.TEST_START_DATE


def read_messages(data_dir: str, comparison: str) -> list[dict]:
    condition = f"message_text != '' AND log_date {comparison} DATE '{SPLIT_DATE}'"
    return query_duckdb_rows(f"FROM {valid_rows()} WHERE {condition}", data_dir)


def filter_labelled(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["final_intent"] not in (None, "", *MISS_INTENTS)]


def test_intent_model_outperforms_majority_class_baseline(spark, sample_dir, warehouse):
    predictions_df, metrics = train_and_evaluate(
        "intent", Dataset(spark, sample_dir).log(), SPLIT_DATE, warehouse
    )
    intent_by_text = dict(predictions_df.drop("row_count").collect())
    label_counts = Counter(
        row["final_intent"] for row in filter_labelled(read_messages(sample_dir, "<"))
    )
    test_pdf = pd.DataFrame(filter_labelled(read_messages(sample_dir, ">=")))
    accuracy = (
        test_pdf.message_text.map(intent_by_text) == test_pdf.final_intent
    ).mean()
    assert (
        accuracy
        >= (test_pdf.final_intent == label_counts.most_common(1)[0][0]).mean() + 0.4
    )
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert set(intent_by_text.values()) <= set(label_counts)

    loaded_model = MODELS["intent"].load(metrics["model_path"])
    assert_rows(
        loaded_model.suggest(predictions_df.select("message_text")),
        intent_by_text.items(),
    )


def test_miss_risk_model_meets_auc_threshold_and_matches_test_miss_rate(
    spark, sample_dir, warehouse
):
    predictions_df, metrics = train_and_evaluate(
        "miss_risk", Dataset(spark, sample_dir).log(), SPLIT_DATE, warehouse
    )
    test_pdf = pd.DataFrame(read_messages(sample_dir, ">="))
    risk = test_pdf.message_text.map(dict(predictions_df.drop("row_count").collect()))
    is_miss = test_pdf.final_intent.isin(MISS_INTENTS)
    auc = (risk.rank()[is_miss].mean() - (is_miss.sum() + 1) / 2) / (~is_miss).sum()
    assert auc >= 0.7 and metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert risk.between(0, 1).all() and risk.mean() == pytest.approx(
        is_miss.mean(), abs=0.1
    )
    assert metrics["iterations"] > 1


@pytest.mark.parametrize("kind", MODELS)
def test_scores_every_test_message_without_label_leakage(
    spark, odd_dir, warehouse, kind
):
    log_df = Dataset(spark, odd_dir).log()
    masked_label = expr(f"if(created_time < '{SPLIT_DATE}', final_intent, 'fallback')")
    predictions_df, _ = train_and_evaluate(kind, log_df, SPLIT_DATE, warehouse)
    masked_predictions_df, _ = train_and_evaluate(
        kind, log_df.withColumn("final_intent", masked_label), SPLIT_DATE, warehouse
    )
    assert_rows(masked_predictions_df, predictions_df.collect())
    rows_per_text = Counter(row["message_text"] for row in read_messages(odd_dir, ">="))
    assert_rows(
        predictions_df.dropna().select("message_text", "row_count"),
        rows_per_text.items(),
    )


@pytest.mark.parametrize(("kind", "verdict"), [("intent", None), ("miss_risk", 0.5)])
def test_empty_training_set_gives_neutral_prediction(warehouse, kind, verdict):
    log_df = make_log(("2024-05-02 10:00:00", "ann", "pay", "pay my bill"))
    predictions_df, metrics = train_and_evaluate(
        kind, log_df, date(2024, 5, 1), warehouse
    )
    assert_rows(predictions_df, [("pay my bill", 1, verdict)])
    assert metrics["model_path"] is None


@pytest.mark.parametrize(("kind", "verdict"), [("intent", "pay"), ("miss_risk", 0.0)])
def test_model_trained_on_single_class_predicts_that_class(warehouse, kind, verdict):
    log_df = make_log(
        ("2024-04-30 10:00:00", "ann", "pay", "pay my bill"),
        ("2024-05-02 10:00:00", "ann", "fallback", "???"),
    )
    assert_rows(
        train_and_evaluate(kind, log_df, date(2024, 5, 1), warehouse)[0],
        [("???", 1, verdict)],
    )


def test_clustering_separates_unrelated_subjects():
    rng = random.Random(1)
    subjects = [
        "parcel late courier address tracking box".split(),
        "password reset login code account locked".split(),
        "refund money card invoice charged twice".split(),
    ]
    subject_by_phrase = {
        " ".join(rng.sample(s, 4)): s[0] for s in subjects for _ in range(40)
    }
    missed_rows = [(text, "fallback") for text in [*subject_by_phrase, "???"]]
    log_df = make_df(
        [*missed_rows, ("understood", "pay")],
        "message_text string, final_intent string",
    )
    topic_by_phrase = dict(
        assign_topics(log_df, topics=6).select("phrase", "topic").collect()
    )
    assert (
        topic_by_phrase.pop("???") == UNASSIGNED_TOPIC
        and topic_by_phrase.keys() == subject_by_phrase.keys()
    )
    pairs = {
        (topic, subject_by_phrase[text]) for text, topic in topic_by_phrase.items()
    }
    assert len(pairs) == len(set(topic_by_phrase.values()))


def test_clustering_includes_rare_words(spark):
    columns = "'word' || id AS message_text", "'fallback' AS final_intent"
    log_df = spark.range(70_000).selectExpr(*columns)
    assert (
        assign_topics(log_df, topics=3).where(f"topic != {UNASSIGNED_TOPIC}").count()
        == 70_000
    )


def test_small_feature_dimension_drops_no_terms(spark):
    examples_df = with_terms(
        spark.range(500).selectExpr("'word' || id AS message_text")
    )
    feature_rows = (
        Pipeline(stages=build_term_feature_stages(16))
        .fit(examples_df)
        .transform(examples_df)
        .collect()
    )
    assert {(row.features.size, row.features.values.sum()) for row in feature_rows} == {
        (16, 2)
    }


@pytest.mark.parametrize("texts", [["???"], ["help", "help!"], ["help", "bye", "?"]])
def test_keeps_all_phrases_when_fewer_than_topics(texts):
    log_df = make_log(*((None, None, "fallback", text) for text in texts))
    assert_rows(assign_topics(log_df).select("phrase"), zip(texts))


def test_topics_cover_every_missed_message(spark, data_dir):
    topics = collect_dicts(
        queries.cluster_missed_messages(spark, data_dir).orderBy("topic_no")
    )
    missed_rows = [
        row
        for row in table_rows(data_dir, "processed_logs")
        if row["final_intent"] in MISS_INTENTS
        and (row["message_text"] or "").strip(" \t\r\n")
    ]
    miss_counts = [topic["misses"] for topic in topics]
    assert sum(miss_counts) == len(missed_rows) and miss_counts == sorted(
        miss_counts, reverse=True
    )
    phrase_counts = [topic["phrases"] for topic in topics]
    assert max(phrase_counts) < 0.4 * sum(phrase_counts)
    assert sum(1 for topic in topics if not topic["examples"]) <= 1
