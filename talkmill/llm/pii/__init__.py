"""Detect and redact PII, using rules for unambiguous formats and boosted trees for the rest."""

from talkmill.llm.pii.detector import (
    Detector,
    find_personal_data,
    redact,
    train_detector,
)
from talkmill.llm.pii.examples import planted_examples

__all__ = [
    "Detector",
    "find_personal_data",
    "planted_examples",
    "redact",
    "train_detector",
]
