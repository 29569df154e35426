"""Remove long duplicate substrings from a corpus using a distributed suffix array."""

from talkmill.llm.suffix_dedup.repeats import remove_repeats

__all__ = ["remove_repeats"]
