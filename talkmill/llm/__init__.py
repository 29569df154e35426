"""Prepare a text corpus for training a language model: filter, deduplicate, redact, search, pack.

Nothing else in the library imports this package. Its operators take DataFrames of *documents*
(``doc_id``, ``text``) or of *vectors* (``vec_id``, ``embedding``) and ignore or pass through all
other columns, regardless of name. Unless documented otherwise, null text is treated as empty,
duplicate rows are separate documents, null ids are preserved, and empty input gives empty output.
Character-level operators decode invalid UTF-8 bytes as U+FFFD.
"""
