"""Train a PII span classifier and apply it to documents without a shuffle."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, xxhash64

from talkmill.llm.core import arrays, documents
from talkmill.llm.core.tasks import map_batches, prepare_session
from talkmill.llm.pii import boosting, spans
from talkmill.llm.pii.features import extract_features
from talkmill.llm.pii.spans import LEARNED_KINDS, Span

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

_CANDIDATES_PER_BATCH = 2**14


@dataclass(frozen=True)
class Detector:
    """PII detector using boosted trees, Platt scaling, and a threshold for each learned kind.

    If `trees` is None, only the rule-based (base) spans are detected.
    """

    trees: boosting.BoostedTrees | None = None
    calibration: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] = field(default_factory=dict)

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each row of `features`."""
        slope, intercept = self.calibration
        return boosting.sigmoid(slope * self.trees.margins(features) + intercept)

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's base spans and most probable non-overlapping candidates, sorted."""
        matched_rows = np.flatnonzero(
            arrays.numbers(pc.match_substring_regex(texts, spans.PREFILTER_PATTERN))
        )
        detected: list[list[Span]] = [[] for _ in range(len(texts))]
        candidates, covered = [], {}
        for row, text in zip(
            matched_rows.tolist(), texts.take(matched_rows).to_pylist()
        ):
            lines = spans.find_candidate_lines(text)
            detected[row], covered[row] = spans.find_base_spans(text, lines), bytearray(
                len(text)
            )
            row_candidates = (
                spans.find_candidate_spans(text, lines, detected[row])
                if self.trees
                else []
            )
            candidates += [(row, text, span) for span in row_candidates]
        accepted = _drop_spans_within_secrets(self._accepted(iter(candidates)))
        for *_, row, span in sorted(accepted, reverse=True):
            if covered[row].find(1, span.start, span.end) < 0:
                covered[row][span.start : span.end] = b"\1" * (span.end - span.start)
                detected[row].append(span)
        return list(map(spans.in_order, detected))

    def _accepted(self, candidates: Iterator[tuple[int, str, Span]]) -> Iterator[tuple]:
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            probs = self.chances(
                np.array([extract_features(text, span) for _, text, span in batch])
            )
            for prob, (row, _, span) in zip(probs.tolist(), batch):
                if prob >= self.thresholds[span.kind]:
                    yield prob, span.end - span.start, row, span


def train_detector(
    examples: DataFrame, *, max_candidates: int = 50_000, precision: float = 0.98
) -> Detector:
    """Train on `examples`, each a ``text`` with all its ground-truth ``spans`` of learned kinds.

    Candidate generation and feature extraction run on Spark, and at most `max_candidates` rows are
    collected for fitting. Two thirds train the trees. The rest are held out to calibrate them and
    tune each kind's threshold to the target `precision`. If either split is empty, the returned
    detector finds only base spans.
    """
    annotated = examples.select(documents.text(), col("spans").cast(SPANS_SCHEMA))
    labelled = map_batches(
        annotated.withColumn("draw", xxhash64("text")),
        _label_candidates,
        "draw long, features array<double>, label boolean",
    )
    sample = labelled.orderBy("draw", "features").limit(max_candidates).toArrow()
    is_held_out = arrays.numbers(sample["draw"]) % 3 == 0
    if is_held_out.all() or not is_held_out.any():
        return Detector()
    features = arrays.to_ragged_lists(sample["features"])[0].reshape(len(sample), -1)
    labels = arrays.numbers(sample["label"])
    trees = boosting.fit_trees(features[~is_held_out], labels[~is_held_out])

    features, labels = features[is_held_out], labels[is_held_out]
    calibration = boosting.fit_platt(trees.margins(features), labels)
    probs = Detector(trees, calibration).chances(features)
    kind_ids = features[:, 0]
    thresholds = {
        kind: boosting.find_precision_threshold(
            probs[kind_ids == kind_id], labels[kind_ids == kind_id], precision
        )
        for kind_id, kind in enumerate(LEARNED_KINDS)
    }
    return Detector(trees, calibration, thresholds)


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (kind, start, end).

    Spans are sorted by start, then kind. Offsets are in code points and ends are exclusive. Base
    spans are always included, even if they overlap other spans. Null or empty texts have no spans.
    """
    schema = f"doc_id long, spans {SPANS_SCHEMA}"
    return map_batches(
        documents.select_texts(docs), partial(_detect_spans, detector), schema
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    All rows and columns of `docs` are preserved. Overlapping spans are merged and labelled with the
    first span's kind. Texts without spans, including nulls, are left unchanged.
    """

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, detector.find(texts))
        redacted = [
            _redact_spans(text.as_py(), detected) if detected else None
            for text, detected in pairs
        ]
        return pa.array(redacted, pa.string())

    prepare_session(docs.sparkSession)
    text = coalesce(redact_or_null(documents.valid_text()), "text")
    return documents.with_updated_lengths(docs.withColumn("text", text))


def _drop_spans_within_secrets(accepted: Iterator[tuple]) -> Iterator[tuple]:
    """Drop spans contained in an accepted secret.

    Otherwise a higher-probability substring could displace the secret and leave part of it exposed.
    """
    last_secret_end = (0, 0)
    for entry in sorted(
        accepted, key=lambda entry: (entry[2], entry[3].start, -entry[3].end)
    ):
        _, _, row, span = entry
        if (row, span.end) > last_secret_end:
            yield entry
            if span.kind == "secret":
                last_secret_end = row, span.end


def _detect_spans(detector: Detector, batch: pa.RecordBatch) -> pa.RecordBatch:
    detected = pa.array(detector.find(batch["text"]), SPANS_TYPE)
    return pa.record_batch({"doc_id": batch["doc_id"], "spans": detected})


def _redact_spans(text: str, sorted_spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted_spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _label_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for example in batch.to_pylist():
        text, true_spans = example["text"], {
            Span(**span) for span in example["spans"] or []
        }
        lines = spans.find_candidate_lines(text)
        rows += [
            {
                "draw": example["draw"],
                "features": extract_features(text, span),
                "label": span in true_spans,
            }
            for span in spans.find_candidate_spans(
                text, lines, spans.find_base_spans(text, lines)
            )
        ]
    fields = {
        "draw": pa.int64(),
        "features": pa.list_(pa.float64()),
        "label": pa.bool_(),
    }
    return pa.RecordBatch.from_pylist(rows, pa.schema(fields))
