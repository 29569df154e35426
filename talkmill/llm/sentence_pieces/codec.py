"""Encode and decode documents within each partition, without a shuffle."""

import codecs
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from talkmill.llm.core import arrays, documents
from talkmill.llm.core.segments import SegmentCache, read_tokenizer
from talkmill.llm.core.tasks import map_batches
from talkmill.llm.sentence_pieces.model import PieceKind, Model, Piece, parse_model
from talkmill.llm.sentence_pieces.normaliser import Normaliser
from talkmill.llm.sentence_pieces.transducer import PieceTransducer

_DECODE_ERROR_HANDLER = "talkmill-replace-each-byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


def encode_pieces(docs: DataFrame, *, model_path: str | None = None) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, its piece ``ids`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the original text; normalisation may change
    the text, and a literal U+2581 decodes to a space. Null or empty text produces no ids. The model
    defaults to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    encode = partial(_encode, _read_model_file(docs, model_path))
    schema = "doc_id long, ids array<int>, round_trip boolean"
    return map_batches(documents.select_texts(docs), encode, schema)


def decode_pieces(encoded: DataFrame, *, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the decoded ``text``.

    Null or empty ``ids`` decode to an empty string, and control pieces are dropped. A null or
    out-of-vocabulary id is treated as the unknown piece. Each invalid UTF-8 byte becomes U+FFFD.
    """
    ids = coalesce(col("ids").cast("array<long>"), array()).alias("ids")
    decode = partial(_decode_batch, _read_model_file(encoded, model_path))
    return map_batches(
        encoded.select(documents.doc_id(), ids), decode, "doc_id long, text string"
    )


class Codec:
    """Batch encoder and decoder for a compiled SentencePiece model."""

    def __init__(self, model: Model):
        self._normaliser = Normaliser(model)
        self._transducer = PieceTransducer(model)
        self._cache = SegmentCache(self._encode_segments)
        # All paths pass through the same state between two bytes that are not adjacent in any
        # piece. Splitting there gives recurring segments that can be encoded separately and cached.
        self._is_cut = np.arange(2**16) & 0xC0 != 0x80
        for text in model.ids(PieceKind.NORMAL) | model.ids(PieceKind.USER_DEFINED):
            self._is_cut[
                [first << 8 | second for first, second in pairwise(text.encode())]
            ] = False
        self._surfaces = pa.array(
            [_get_surface_bytes(model, piece) for piece in model.pieces], pa.binary()
        )
        self._squeezes = model.squeeze_blanks
        strip_prefix = model.leading_blank or model.squeeze_blanks
        self._opens_with_blank = np.array(
            [strip_prefix and p.text[:1] == " " for p in model.pieces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = arrays.to_ragged_bytes(self._normaliser.apply(texts))
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        ids, offsets = self._cache.encode(data, offsets, self._is_cut[byte_pairs])
        # Collapse consecutive unknown characters into a single unknown piece.
        keep_mask = arrays.is_run_start(ids) | (ids != self._transducer.unknown_id)
        keep_mask[offsets[offsets < len(ids)]] = True
        num_dropped = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        return arrays.to_list_column(ids[keep_mask], offsets - num_dropped)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = arrays.numbers(id_lists.flatten().fill_null(-1))
        ids = np.where(
            (0 <= ids) & (ids < len(self._surfaces)), ids, self._transducer.unknown_id
        )
        data, piece_offsets = arrays.to_ragged_bytes(self._surfaces.take(ids))
        offsets = piece_offsets[
            arrays.lengths_to_offsets(arrays.numbers(id_lists.value_lengths()))
        ]
        starts = self._past_leading_blanks(ids, piece_offsets, offsets)
        parts = (
            data[start:end] for start, end in zip(starts.tolist(), offsets[1:].tolist())
        )
        return pa.array(
            [str(part, "utf-8", _DECODE_ERROR_HANDLER) for part in parts], pa.string()
        )

    def _past_leading_blanks(
        self, ids, piece_offsets: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each text's start offset, skipping the prefix space added by the normaliser.

        If the model collapses whitespace, leading pieces that are just a space are skipped too.
        """
        starts = offsets[:-1].copy()
        rows = np.arange(len(offsets) - 1)
        while len(rows := rows[starts[rows] < offsets[rows + 1]]):
            first_piece = np.searchsorted(piece_offsets, starts[rows], side="right") - 1
            starts[rows] += self._opens_with_blank[ids[first_piece]]
            rows = rows[
                (starts[rows] == piece_offsets[first_piece + 1]) & self._squeezes
            ]
        return starts

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self._transducer.encode, segments.to_pylist()), pa.list_(pa.int32())
        )


def _get_surface_bytes(model: Model, piece: Piece) -> bytes:
    if piece.kind == PieceKind.BYTE:
        return bytes.fromhex(piece.text[3:5])
    special_surfaces = {
        PieceKind.CONTROL: b"",
        PieceKind.UNKNOWN: model.unknown_surface,
    }
    return special_surfaces.get(piece.kind, piece.text.encode())


def _read_model_file(df: DataFrame, path: str | None) -> bytes:
    """Read and validate the model file so that a bad model fails before any task starts."""
    content = read_tokenizer(df.sparkSession, path, "piece_bpe_32k.model")
    parse_model(content)
    return content


@lru_cache(maxsize=1)
def _get_codec(model_bytes: bytes) -> Codec:
    """Compile the codec once per Python worker so that its caches are reused across tasks."""
    return Codec(parse_model(model_bytes))


def _encode(model_bytes: bytes, batch: pa.RecordBatch) -> pa.RecordBatch:
    codec = _get_codec(model_bytes)
    ids = codec.encode(batch["text"])
    round_trip = pc.equal(codec.decode(ids), batch["text"])
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
    )


def _decode_batch(model_bytes: bytes, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = _get_codec(model_bytes).decode(batch["ids"])
    return pa.record_batch({"doc_id": batch["doc_id"], "text": texts})
