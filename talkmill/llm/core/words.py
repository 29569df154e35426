"""Tokenise batches of text into hashed words."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from talkmill.llm.core import arrays

WHITESPACE = " \t\n\v\f\r"
PUNCTUATION = WHITESPACE + string.punctuation


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as a ragged array with one row per text."""

    hashes: np.ndarray
    offsets: np.ndarray
    # Byte offsets of each word in the batch's concatenated UTF-8 data.
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array, separators: str = WHITESPACE) -> Words:
    """Split `texts` on the ASCII `separators`, lowercase ASCII letters and hash each word."""
    raw, text_offsets = arrays.to_ragged_bytes(texts)
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    in_word = data != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = arrays.hash_slices(data, starts, ends - starts)
    return Words(hashes, np.searchsorted(starts, text_offsets), starts, ends)


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each row's shingles of `size` values. Shorter rows give one shingle, empty rows none."""
    counts = np.diff(offsets)
    remaining = np.repeat(offsets[1:], counts) - np.arange(len(hashes))
    shingles = hashes.copy()
    for step in range(1, size):
        extended = arrays.mix64(shingles[:-step] * arrays.GOLDEN_GAMMA + hashes[step:])
        np.copyto(shingles[:-step], extended, where=remaining[:-step] > step)
    is_valid = remaining >= size
    is_valid[offsets[:-1][counts > 0]] = True
    return shingles[is_valid], arrays.lengths_to_offsets(
        np.maximum(counts - size + 1, counts > 0)
    )
