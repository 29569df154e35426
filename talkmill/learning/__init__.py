"""Spark ML models trained on the log's message texts.

Identical messages are aggregated into one weighted example before any text processing, so a
greeting that makes up a third of the log costs no more than any other message. Model size is
bounded by a vocabulary limit, regardless of data volume.
"""
