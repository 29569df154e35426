"""Tests for the corpus operators. All texts, addresses and keys in them are synthetic."""
