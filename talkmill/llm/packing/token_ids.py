"""Encode batches of text as token ids using a ``tokenizers`` JSON file."""

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from talkmill.llm.core import arrays
from talkmill.llm.core.segments import SegmentCache

# The byte-level pre-tokenizer always splits before the last whitespace character of a run, and
# between a letter and a full stop or comma; the two sides are encoded independently. No whitespace
# character starts with a byte in the ranges listed.
_SPLIT_BEFORE = re.compile(rb"[ \n][!-~\xc3-\xe0\xe4-\xf4]")
_SPLIT_BETWEEN = re.compile(rb"[A-Za-z][.,]")
_STRINGS_PER_CALL = 32


class TokenEncoder:
    """Produces the same ids as the tokenizer, without added special tokens, truncation or padding.

    With a plain byte-level tokenizer, each distinct word is encoded once, which is much faster.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_segments = _supports_segment_splitting(json.loads(tokenizer_json))
        self._cache = SegmentCache(self._encode_segments)
        byte_pairs = [pair.to_bytes(2) for pair in range(2**16)]
        rules = [
            2 * bool(_SPLIT_BEFORE.match(p)) + bool(_SPLIT_BETWEEN.match(p))
            for p in byte_pairs
        ]
        self._rule_of_pair = np.array(rules, np.uint8)
        # A byte-level token uses one character per byte, so its length is its byte count.
        vocabulary = self._tokenizer.get_vocab()
        self._bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes_of[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array."""
        if not self._by_segments:
            rows = [self._ids(text) for text in texts.to_pylist()]
            return arrays.to_ragged_lists(pa.array(rows, pa.list_(pa.int32())))
        data, offsets = arrays.to_ragged_bytes(texts)
        return self._cache.encode(data, offsets, self._cuts(data, offsets))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask over ``data[1:]`` marking the bytes where a segment may start."""
        rules = self._rule_of_pair.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        # Don't pair a text's trailing whitespace with the first byte of the next text.
        follows_whitespace = np.concatenate([[False], rules == 2, [False]])
        follows_whitespace[offsets] = False
        return (rules == 1) | follows_whitespace[2:]

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        # The tokenizer is faster on long strings, so merge segments wherever it will re-split them.
        data, byte_offsets = arrays.to_ragged_bytes(segments)
        merge_points = 1 + np.flatnonzero(
            self._cuts(data, byte_offsets)[byte_offsets[1:-1] - 1]
        )
        strings = arrays.to_binary_column(
            data, np.delete(byte_offsets, merge_points)
        ).view(pa.string())
        id_batches = (
            self._ids(strings[start : start + _STRINGS_PER_CALL].to_pylist())
            for start in range(0, len(strings), _STRINGS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        token_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._bytes_of[ids]), byte_offsets
        )
        return arrays.to_list_column(ids, token_offsets)

    def _ids(self, text: str | list[str]) -> list[int]:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids


@lru_cache(maxsize=1)
def token_ids(tokenizer_json: bytes) -> TokenEncoder:
    """Return one encoder per Python worker, so that all its tasks share the segment cache."""
    return TokenEncoder(tokenizer_json)


def _supports_segment_splitting(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("end_of_word_suffix")
        and not config["model"].get("continuing_subword_prefix")
        and all(map(_is_within_segment, config["added_tokens"]))
    )


def _is_within_segment(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    content = token["content"].encode()
    return not (
        is_context_sensitive
        or re.search(rb"[^!-~]", content)
        or _SPLIT_BETWEEN.search(content)
    )
