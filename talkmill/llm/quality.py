"""Score documents for quality with logistic regression over hashed word n-grams.

Features are unigrams and bigrams of words and of *word shapes* (the character class of the first
and last byte, the length, and whether the word repeats the previous one). Shapes generalise to
out-of-vocabulary words. Weights are trained with FTRL-Proximal (McMahan et al.,
"Ad Click Prediction: a View from the Trenches", KDD 2013): shards train in parallel from the same
starting state, and their states are averaged after each epoch. Scores depend only on the document
text.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod

from talkmill.llm.core import arrays, documents
from talkmill.llm.core.sampling import bounded_sample
from talkmill.llm.core.tasks import (
    StagingArea,
    map_batches,
    map_groups,
    prepare_session,
)
from talkmill.llm.core.words import Words, hash_shingles, split_words

FEATURE_BITS = 18
DEFAULT_QUALITY_THRESHOLD = 0.7

# Also the minimum number of updates per shard per epoch, so small training sets still converge.
_EXAMPLES_PER_SHARD = 2500
# Map letters and digits to their class, and non-ASCII bytes to "a". Other bytes are unchanged.
_BYTE_SHAPES = np.array(
    [ord("a") if byte > 127 else byte for byte in range(256)], np.uint64
)
_BYTE_SHAPES[ord("a") : ord("z") + 1] = ord("a")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate (`alpha`, `beta`) and regularisation (`l1`, `l2`)."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.05

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus regularisation."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label
    ) -> float:
        """Update `state` (rows z and n) in place on one example and return the pre-update loss."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        margin = float(weights @ values)
        gradient = (_sigmoid(margin) - label) * values
        new_n = n + gradient**2
        state[0, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = new_n
        return np.logaddexp(0, margin) - label * margin


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per hashed feature, so its size is independent of the corpus."""

    weights: np.ndarray
    epochs: int = 0

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, features, values = _extract_features(texts)
        return _sigmoid(np.bincount(rows, self.weights[features] * values, len(texts)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 20_000,
    learner: FtrlParams = FtrlParams(),
    tolerance: float = 0.01,
) -> QualityModel:
    """Train a binary classifier on `docs` using `labels` (``doc_id`` and the `label` column).

    Samples at most `max_examples` labelled rows by id hash and trains until an epoch improves the
    mean loss by less than `tolerance`. Labels other than 0 or 1 are ignored, and conflicting labels
    for an id are averaged. With no training examples, the model scores every document 0.5.
    """
    labelled = (
        labels.select(documents.doc_id(), col(label).cast("double").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select(documents.doc_id()), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    with StagingArea() as staging:
        sampled_labels = staging.keep(
            bounded_sample(staging.keep(labelled), max_examples, "doc_id")
        )
        n_shards = math.ceil(sampled_labels.count() / _EXAMPLES_PER_SHARD)
        if not n_shards:
            return QualityModel(np.zeros(2**FEATURE_BITS, np.float32))
        # Deduplicate by id so that duplicate ids can't push the sample above max_examples.
        sample = (
            documents.select_texts(docs)
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
        )
        schema = "doc_id long, label double, features binary, values binary"
        examples = staging.keep(map_batches(sample, _build_examples, schema))
        examples = examples.withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
        return _fit(examples, learner, tolerance)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` class.

    ``predicted`` is 1 if the score is at least `threshold`. Texts are not truncated. Null or empty
    texts are scored on length alone.
    """
    scored = docs.select("doc_id", _score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Filter `docs` to rows scoring at least `threshold`, preserving all columns."""
    return docs.filter(_score_column(docs, model) >= threshold)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    prepare_session(docs.sparkSession)
    return quality_score(documents.text())


def _fit(examples: DataFrame, learner: FtrlParams, tolerance: float) -> QualityModel:
    state = np.zeros((2, 2**FEATURE_BITS), np.float32)
    loss = math.inf
    epochs = 0
    while True:
        train_fn = partial(_train_shard, learner, state, epochs)
        results = map_groups(
            examples, ["shard"], train_fn, "shard int, state binary, loss double"
        )
        results = sorted(results.collect())
        shard_states = [np.frombuffer(result.state, np.float32) for result in results]
        state = np.mean(shard_states, axis=0).reshape(state.shape)
        prev_loss = loss
        loss = np.mean([result.loss for result in results])
        epochs = epochs + 1
        if min(prev_loss - loss, loss) < tolerance:
            return QualityModel(learner.weights(*state), epochs)


def _train_shard(
    learner: FtrlParams, state: np.ndarray, seed: int, shard: pa.Table
) -> pa.Table:
    shard, state = shard.sort_by("doc_id"), state.copy()
    examples = [
        (np.frombuffer(features, np.int32), np.frombuffer(values, np.float32), label)
        for features, values, label in zip(
            *(shard[name].to_pylist() for name in ("features", "values", "label"))
        )
    ]
    order = np.random.default_rng(seed).permutation(
        max(len(examples), _EXAMPLES_PER_SHARD)
    )
    loss = np.mean([learner.update(state, *examples[i % len(examples)]) for i in order])
    return pa.table(
        {"shard": shard["shard"][:1], "state": [state.tobytes()], "loss": [loss]}
    )


def _build_examples(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows, features, values = _extract_features(batch["text"])
    order = np.argsort(rows, kind="stable")
    offsets = arrays.lengths_to_offsets(np.bincount(rows))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "features": arrays.to_binary_column(
                features[order].astype(np.int32), offsets
            ),
            "values": arrays.to_binary_column(values[order], offsets),
        }
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return a sparse feature matrix in COO format: row indices, feature indices and values.

    Each n-gram type uses a quarter of the feature space and is L2-normalised per text.
    """
    words = split_words(texts)
    bits = FEATURE_BITS - 2
    sequences = (words.hashes, _hash_word_shapes(texts, words))
    ngram_types = [(hashes, size) for hashes in sequences for size in (1, 2)]
    all_rows = np.arange(len(texts))
    ones = np.ones(len(texts), np.float32)
    # The first features are reserved for the bias and the log2-bucketed word count.
    n_reserved = 64
    parts = [
        (all_rows, 0 * all_rows, ones),
        (all_rows, 1 + np.frexp(words.counts)[1], ones / 4),
    ]
    for type_index, (hashes, size) in enumerate(ngram_types):
        ngrams, offsets = hash_shingles(hashes, words.offsets, size)
        buckets = ((ngrams >> 32) * np.uint64(2**bits - n_reserved) >> 32).view(
            np.int64
        ) + n_reserved
        rows, buckets, counts = arrays.count_pairs(
            arrays.offsets_to_row_indices(offsets), buckets, bits
        )
        term_freqs = (counts / np.diff(offsets)[rows]).astype(np.float32)
        parts.append((rows, buckets + (type_index << bits), np.sqrt(term_freqs)))
    return tuple(map(np.concatenate, zip(*parts)))


def _hash_word_shapes(texts: pa.Array, words: Words) -> np.ndarray:
    data, _ = arrays.to_ragged_bytes(texts)
    is_repeat = ~arrays.is_run_start(words.hashes)
    is_repeat[words.offsets[:-1][words.counts > 0]] = False
    length_buckets = np.frexp(words.ends - words.starts)[1] // 2
    shapes = _BYTE_SHAPES[data[words.starts]] << 8 | _BYTE_SHAPES[data[words.ends - 1]]
    return arrays.mix64(
        shapes << 8 | (2 * length_buckets + is_repeat).astype(np.uint64)
    )


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
