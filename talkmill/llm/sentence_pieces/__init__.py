"""Encode and decode text with a SentencePiece model compiled into finite-state transducers."""

from talkmill.llm.sentence_pieces.codec import decode_pieces, encode_pieces

__all__ = ["decode_pieces", "encode_pieces"]
