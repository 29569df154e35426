"""Pack documents into training sequences, placing similar documents together."""

from talkmill.llm.packing.sequences import pack_by_retrieval, padded_sequences

__all__ = ["pack_by_retrieval", "padded_sequences"]
