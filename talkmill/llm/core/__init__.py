"""Shared utilities for corpus operators: vectorised execution, tokenisation and document keys."""
