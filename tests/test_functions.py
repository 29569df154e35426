"""Tests for timestamp, intent and text functions. All inputs, valid or malformed, are synthetic."""

import math
import unicodedata
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import array, col

from talkmill.functions import text, times
from talkmill.functions.intents import is_miss, is_too_long
from talkmill.operators.classify import classify
from talkmill.schemas import SchemaError
from tests.support.comparing import assert_rows
from tests.support.frames import make_df
from tests.support.odd_tables import BAD_TIMES, EXPORT_TIME_FORMATS


def evaluate(expression: Column, values, dtype: str = "string") -> dict:
    """Evaluate `expression` with `values` in the ``value`` column and map each to its result."""
    df = make_df([(value,) for value in values], f"value {dtype}")
    return dict(df.select("value", expression).collect())


def test_parses_all_export_timestamp_formats():
    expected = {
        "06-MAY-24 03.07.41.250318999 PM": datetime(2024, 5, 6, 15, 7, 41, 250318),
        "06-may-24 12.00.00 am": datetime(2024, 5, 6),
        "06-May-24 12:30:00.5 Pm": datetime(2024, 5, 6, 12, 30, 0, 500000),
        "31-DEC-99 23.59.59": datetime(2099, 12, 31, 23, 59, 59),
        "29-FEB-00 00.00.00": datetime(2000, 2, 29),
        "02/07/2024 15.40.45": datetime(2024, 7, 2, 15, 40, 45),
        "2024-07-02 15:40:45.123456789": datetime(2024, 7, 2, 15, 40, 45, 123456),
        # This time falls in a DST gap in the session time zone.
        "10-MAR-24 02.30.00 AM": datetime(2024, 3, 10, 2, 30),
    }
    assert evaluate(times.parse_export_time("value"), expected) == expected


def test_invalid_export_timestamps_parse_to_null():
    invalid_times = [
        *BAD_TIMES,
        *("06-MAY-24 00.07.41 AM", "06/05/2024 03.07.41 PM", "06-MAY-24 03:07.41"),
        *("06-MAY-24 03.07.60", "06-MAY-24 03.07.41.", "06-MAY-24 03.07.41.1234567890"),
        *(
            "29-FEB-23 10.00.00",
            "06-MAY-24  03.07.41",
            "٠٦-MAY-24 03.07.41",
            "13/13/2024 10.00.00",
        ),
    ]
    assert evaluate(times.parse_export_time("value"), invalid_times) == dict.fromkeys(
        invalid_times
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.datetimes(datetime(2000, 1, 1), datetime(2099, 12, 31)), min_size=30)
)
def test_export_timestamps_round_trip(timestamps):
    expected = {
        timestamp.strftime(fmt): (
            timestamp if "%f" in fmt else timestamp.replace(microsecond=0)
        )
        for timestamp in timestamps
        for fmt in EXPORT_TIME_FORMATS
    }
    assert evaluate(times.parse_export_time("value"), expected) == expected


def test_stored_timestamps_require_exact_format():
    expected = dict.fromkeys(
        [*BAD_TIMES, "2024-04-28 10:00:00.5", "28-APR-24 10.00.00"]
    )
    expected["2024-03-10 02:30:00"] = datetime(2024, 3, 10, 2, 30)
    assert evaluate(times.parse_stored_time("value"), expected) == expected


def test_formatting_truncates_fractional_seconds():
    timestamp = datetime(2024, 3, 10, 2, 59, 59, 999999)
    value_col = col("value")
    formatted_col = array(
        times.format_stored_time(value_col), times.format_iso_time(value_col)
    )
    actual = evaluate(formatted_col, [timestamp], "timestamp_ntz")
    assert actual[timestamp] == ["2024-03-10 02:59:59", "2024-03-10T02:59:59"]


def test_serial_dates_round_to_nearest_millisecond():
    expected = {
        45418.5: datetime(2024, 5, 6, 12),
        45418.999999999: datetime(2024, 5, 7),
        0.0: datetime(1899, 12, 30),
        1e300: None,
    }
    assert (
        evaluate(times.from_serial_days(col("value")), expected, "double") == expected
    )


def test_final_intent_uses_first_matching_rule():
    cases = [
        ("fallback", 0.1, 0.6, "fallback", "fallback"),
        ("Fallback", 0.1, 0.6, "bot_khong_hieu", "low_confidence"),
        (None, 0.1, 0.6, "bot_khong_hieu", "low_confidence"),
        ("pay", 0.1, math.nan, "pay", "unscored"),
        ("pay", None, 0.6, "pay", "unscored"),
        ("pay", 0.6, 0.6, "pay", "accepted"),
        (None, 0.9, 0.6, None, "accepted"),
    ]
    schema = "intent_name string, intent_confidence double, nlu_threshold double"
    assert_rows(
        classify(make_df([case[:3] for case in cases], schema), with_reason=True), cases
    )


def test_score_columns_are_optional_but_intent_name_is_required():
    predictions_df = make_df(
        [("pay", 0.0)], "INTENT_NAME string, INTENT_CONFIDENCE double"
    )
    assert_rows(classify(predictions_df), [("pay", 0.0, "pay")])
    with pytest.raises(SchemaError, match="intent_name"):
        classify(predictions_df.drop("intent_name"))


def test_is_miss_matches_exactly_and_never_returns_null():
    expected = {
        "fallback": True,
        "bot_khong_hieu": True,
        "fallback ": False,
        None: False,
    }
    assert evaluate(is_miss("value"), expected) == expected


def test_intent_length_is_counted_in_code_points():
    expected = {"\U0001f642" * 100: False, "x" * 100 + " ": True, None: False}
    assert evaluate(is_too_long("value"), expected) == expected


def test_removes_quotes_and_strips_unicode_whitespace():
    expected = {'\xa0"a b"　\t': "a b", "“ Ann ”": "Ann", "it's": "it's", "​x": "​x"}
    assert (
        evaluate(text.strip_whitespace(text.remove_quotes("value")), expected)
        == expected
    )


def test_normalises_phrase_case_whitespace_and_unicode():
    decomposed = unicodedata.normalize("NFD", " CAFÉ\r\n  au\tlait! ")
    expected = {decomposed: "café au lait!", "a\xa0b": "a\xa0b", None: ""}
    assert evaluate(text.normalise_phrase("value"), expected) == expected


def test_extracts_words_from_long_message_without_truncation():
    message = "Hello, " * 5000 + "Mật khẩu 42?"
    assert evaluate(text.words("value"), [message]) == {
        message: ["hello", "mat", "khau", "42"]
    }
