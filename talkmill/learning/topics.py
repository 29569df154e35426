"""Cluster the messages that the bot missed into topics, to discover missing intents."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    lit,
    row_number,
    struct,
    unwrap_udt,
)

from talkmill.functions.intents import is_fallback, is_miss
from talkmill.functions.text import normalise_phrase, words
from talkmill.learning.messages import UNLIMITED_ITERATIONS, build_term_feature_stages
from talkmill.runtime import materialize

# Topic id for messages with no distinguishing terms, such as "???" or a single emoji.
UNASSIGNED_TOPIC = -1

_NUM_HASH_FEATURES = 2**16

_logger = logging.getLogger(__name__)


def assign_topics(log: DataFrame, topics: int = 40, seed: int = 1) -> DataFrame:
    """Return each distinct missed ``phrase`` with ``misses``, ``fallbacks``, ``terms`` and ``topic``.

    Runs k-means on TF-IDF vectors to form at most `topics` clusters. Cosine distance is used because
    Euclidean distance would put half the phrases in one cluster. Phrases are not weighted by
    frequency, so that one very frequent message can't dominate several clusters.
    """
    phrases = materialize(
        log.filter(is_miss())
        .withColumns(
            {
                "phrase": normalise_phrase("message_text"),
                "gave_up": is_fallback("final_intent"),
            }
        )
        .filter("phrase != ''")
        .groupBy("phrase")
        .agg(count("*").alias("misses"), count_if("gave_up").alias("fallbacks"))
        .withColumn("terms", words("phrase"))
    )
    if phrases.filter("size(terms) > 0").isEmpty():
        return phrases.withColumn("topic", lit(UNASSIGNED_TOPIC))

    stages = [
        *build_term_feature_stages(_NUM_HASH_FEATURES),
        IDF(inputCol="features", outputCol="weights"),
    ]
    tfidf_df = materialize(
        Pipeline(stages=stages).fit(phrases).transform(phrases).drop("features")
    )
    is_nonzero = exists(unwrap_udt("weights")["values"], lambda weight: weight > 0)
    nonzero_df = tfidf_df.filter(is_nonzero)
    assignments = tfidf_df.filter(~is_nonzero).withColumn(
        "topic", lit(UNASSIGNED_TOPIC)
    )
    if not nonzero_df.isEmpty():
        kmeans = KMeans(
            featuresCol="weights",
            predictionCol="topic",
            distanceMeasure="cosine",
            k=topics,
            maxIter=UNLIMITED_ITERATIONS,
            seed=seed,
            # The block solver fails when there are fewer distinct phrases than topics.
            solver="row",
        )
        model = kmeans.fit(nonzero_df)
        _logger.info("the topics converged in %d iterations", model.summary.numIter)
        assignments = assignments.unionByName(model.transform(nonzero_df))
    return assignments.select(*phrases.columns, "topic")


def describe_topics(
    assignments: DataFrame, num_keywords: int = 6, num_examples: int = 3
) -> DataFrame:
    """Summarise each topic's size, keywords and representative phrases, largest topic first.

    Keywords are terms that are frequent in the topic and rare in others. Example phrases are ranked
    by Jaccard similarity to the keywords, with ties broken by miss count. A high ``fallback_share``
    means that the bot rarely had a candidate intent, which suggests that an intent is missing.
    """
    assignments = materialize(assignments)
    topic_share = col("uses") / F.sum("uses").over(Window.partitionBy("term"))
    term_scores = (
        assignments.select("topic", explode("terms").alias("term"))
        .groupBy("topic", "term")
        .agg(count("*").alias("uses"))
        .withColumn("score", col("uses") * topic_share)
    )
    topic_keywords = materialize(
        _collect_top_per_topic(
            term_scores, "term", "keywords", num_keywords, desc("score")
        )
    )
    jaccard_expr = (
        "size(array_intersect(terms, keywords)) / size(array_union(terms, keywords))"
    )
    phrase_scores = assignments.join(topic_keywords, "topic").withColumn(
        "score", expr(jaccard_expr)
    )
    example_order = (desc("score"), desc("misses"))
    topic_examples = _collect_top_per_topic(
        phrase_scores, "phrase", "examples", num_examples, *example_order
    )

    topic_stats = assignments.groupBy("topic").agg(
        F.sum("misses").alias("misses"),
        count("*").alias("phrases"),
        (F.sum("fallbacks") / F.sum("misses")).alias("fallback_share"),
    )
    rank_window = Window.orderBy(desc("misses"), "keywords")
    return (
        topic_stats.join(topic_keywords, "topic", "left")
        .join(topic_examples, "topic", "left")
        .select(
            row_number().over(rank_window).alias("topic_no"),
            "misses",
            "phrases",
            (col("misses") / F.sum("misses").over(Window.partitionBy())).alias(
                "miss_share"
            ),
            "fallback_share",
            concat_ws(", ", "keywords").alias("keywords"),
            concat_ws(" | ", "examples").alias("examples"),
        )
    )


def _collect_top_per_topic(
    df: DataFrame, column: str, output_column: str, limit: int, *order_by: Column
) -> DataFrame:
    """Collect the top `limit` values of `column` per topic into an array sorted by `order_by`."""
    rank = row_number().over(Window.partitionBy("topic").orderBy(*order_by, column))
    sorted_values = array_sort(collect_list(struct("place", column)))[column]
    top_df = df.withColumn("place", rank).filter(col("place") <= limit)
    return top_df.groupBy("topic").agg(sorted_values.alias(output_column))
