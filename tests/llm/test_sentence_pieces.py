"""Compare the codec's token IDs and decoded text with the SentencePiece library."""

import os
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from talkmill.llm import queries
from talkmill.llm.sentence_pieces import decode_pieces, encode_pieces
from talkmill.llm.sentence_pieces.codec import Codec
from talkmill.llm.sentence_pieces.model import PieceKind, parse_model
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    read_sample_texts,
    collect_sorted_tuples,
    with_edge_case_rows,
)

FRAGMENTS = [
    *"abct.=- \n\t▁",
    "   ",
    "the",
    "ing",
    "é",
    "é",
    "ﬁ",
    "　",
    "𝄞",
    "日本",
    "<x>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@cache
def public_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def piece(text: str, score: float, kind: PieceKind = PieceKind.NORMAL) -> bytes:
    fields = b"\x15" + struct.pack("<f", score) + bytes([3 << 3, kind])
    return encode_protobuf_field(1, encode_protobuf_field(1, text.encode()) + fields)


def build_model_variant(name: str) -> bytes:
    """Build a serialized test model. Appended protobuf fields override the model's own values."""
    scores = {
        "▁": -3,
        "a": -2.5,
        "b": -2.25,
        "ab": -4,
        "▁a": -4.125,
        "bc": -1,
        "abc": -9,
        "t": -1,
    }
    unigram = piece("<unk>", 0, PieceKind.UNKNOWN) + b"".join(
        map(piece, scores, scores.values())
    )
    nfkc = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return {
        "public": public_model(),
        "no leading blank": public_model()
        + encode_protobuf_field(3, bytes([3 << 3, 0])),
        "user-defined piece": public_model() + piece("<x>", 0, PieceKind.USER_DEFINED),
        "unigram": unigram,
        "rewrite rules": public_model() + nfkc.serialized_model_proto(),
    }[name]


def test_query_matches_reference_ids_and_round_trips(spark, sample_dir):
    reference = SentencePieceProcessor(model_proto=public_model())
    encoded = [
        (doc_id, reference.encode(text))
        for doc_id, text in read_sample_texts(sample_dir)
    ]
    expected = sort_rows((doc_id, len(ids), True, ids) for doc_id, ids in encoded)
    assert (
        collect_sorted_tuples(queries.sentence_piece_ids(spark, sample_dir)) == expected
    )


def test_edge_case_and_long_texts_round_trip(spark):
    reference = SentencePieceProcessor(model_proto=public_model())
    rows = with_edge_case_rows(
        [generate_text(1, 50_000), "a" * 20_000, " " * 999, "=-" * 500]
    )
    encoded_df = encode_pieces(make_documents_df(spark, rows))
    expected = ((doc_id, reference.encode(text or ""), True) for doc_id, text in rows)
    assert collect_sorted_tuples(encoded_df) == sort_rows(expected)
    assert collect_sorted_tuples(decode_pieces(encoded_df)) == sort_rows(
        (i, text or "") for i, text in rows
    )


@pytest.mark.parametrize(
    "name",
    ["public", "no leading blank", "user-defined piece", "unigram", "rewrite rules"],
)
def test_codec_matches_reference_on_arbitrary_text(name):
    codec = Codec(parse_model(build_model_variant(name)))
    reference = SentencePieceProcessor(model_proto=build_model_variant(name))

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def assert_matches_reference(texts):
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == [reference.encode(text) for text in texts]
        assert codec.decode(ids).to_pylist() == [
            reference.decode(row) for row in ids.to_pylist()
        ]

    assert_matches_reference()


def test_decodes_null_control_and_invalid_ids(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [1, 264, 264, 2]),
        (4, [264, 229, 153]),
        (5, [None, 99_999]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>")
    )
    assert collect_sorted_tuples(decoded_df) == [
        (1, ""),
        (2, ""),
        (3, "a a"),
        (4, "a��"),
        (5, " ⁇  ⁇ "),
    ]


def test_rejects_word_level_model():
    with pytest.raises(ValueError, match="only unigram and BPE"):
        parse_model(public_model() + encode_protobuf_field(2, bytes([3 << 3, 3])))


def test_empty_input_returns_no_rows(spark):
    assert decode_pieces(encode_pieces(make_documents_df(spark, []))).isEmpty()
