"""Group near-duplicate documents with b-bit MinHash."""

from talkmill.llm.near_dedup.groups import drop_near_duplicates, near_duplicate_groups

__all__ = ["drop_near_duplicates", "near_duplicate_groups"]
