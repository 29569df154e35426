"""Tests for the library. Input tables are read from the folder set in ``TEST_DATA_DIR``."""
