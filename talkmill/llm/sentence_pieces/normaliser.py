"""Normalise text with two deterministic byte-level transducers: rewrite rules, then whitespace.

Each has one path per input, so composing it with a string yields a single output string.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from talkmill.llm.core import arrays
from talkmill.llm.sentence_pieces.model import SPACE_SYMBOL, Model

_START, _IN_WORD, _AFTER_BLANK = range(3)
_SPACE = ord(" ")


class Normaliser:
    def __init__(self, model: Model):
        self._rewriter = _Rewriter(model.rewrite_rules) if model.rewrite_rules else None
        self._trims = model.squeeze_blanks
        # An arc reads a byte and emits nothing (0), that byte (1), or a space and the byte (2).
        self._writes = np.ones((3, 256), np.uint8)
        self._writes[_START] += model.leading_blank
        if model.squeeze_blanks:
            self._writes[_AFTER_BLANK] = 2
            self._writes[:, _SPACE] = 0
        # The next state depends only on the input byte, so a batch's transitions can be vectorised.
        self._targets = np.where(
            np.arange(256) == _SPACE, _AFTER_BLANK, _IN_WORD
        ).astype(np.uint16)

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise `texts` into the form that pieces are matched against."""
        if self._rewriter:
            rewritten = map(self._rewriter.apply, texts.cast(pa.binary()).to_pylist())
            texts = pa.array(rewritten, pa.string())
        data, offsets = arrays.to_ragged_bytes(
            pc.utf8_ltrim(texts, " ") if self._trims else texts
        )
        states = np.append(np.uint16(_START), self._targets[data])
        states[offsets] = _START
        emit_counts = self._writes.ravel()[states[:-1] << 8 | data]
        deletes = np.flatnonzero(emit_counts == 0)
        inserts = np.flatnonzero(emit_counts == 2)
        retained = np.delete(data, deletes)
        output_bytes = np.insert(
            retained, inserts - np.searchsorted(deletes, inserts), _SPACE
        )
        offsets = (
            offsets
            + np.searchsorted(inserts, offsets)
            - np.searchsorted(deletes, offsets)
        )
        output = arrays.to_binary_column(output_bytes, offsets).view(pa.string())
        output = pc.replace_substring(output, SPACE_SYMBOL, " ")
        return pc.utf8_rtrim(output, " ") if self._trims else output


class _Rewriter:
    """Applies longest-match rewrite rules, which the model file stores as a double-array trie."""

    def __init__(self, rules: bytes):
        trie_size = int.from_bytes(rules[:4], "little")
        units = np.frombuffer(rules[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._outputs = rules[4 + trie_size :]
        self._labels = (units & 0x800000FF).tolist()
        self._values = (units & 0x7FFFFFFF).tolist()
        self._is_final = (units >> 8 & 1).tolist()
        self._targets = (
            np.arange(len(units)) ^ (units >> 10) << ((units & 0x200) >> 6)
        ).tolist()

    def apply(self, text: bytes) -> bytes:
        output, start = bytearray(), 0
        while start < len(text):
            replacement, start = self._longest_match(text, start)
            output += replacement
        return bytes(output)

    def _longest_match(self, text: bytes, start: int) -> tuple[bytes, int]:
        match = (text[start : start + 1], start + 1)
        state = self._targets[0]
        for pos in range(start, len(text)):
            arc = state ^ text[pos]
            if self._labels[arc] != text[pos]:
                break
            state = self._targets[arc]
            if self._is_final[arc]:
                offset = self._values[state]
                match = self._outputs[offset : self._outputs.index(0, offset)], pos + 1
        return match
