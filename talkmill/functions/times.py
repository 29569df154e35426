"""Parse and format the two wall-clock timestamp formats used in the logs.

*Export time* is the source database's format, such as ``06-MAY-24 03.07.41.250318000 PM``.
*Stored time* is the log table's format: exactly ``yyyy-MM-dd HH:mm:ss``.

Neither has a time zone, so everything here uses ``timestamp_ntz``. Spark's pattern functions
(``to_timestamp``, ``date_format``) convert through the session time zone and would shift times in
a daylight saving gap. Validating the format and extracting the fields avoids that, and is faster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_replace, substring, translate, when

from talkmill.schemas import quoted

# A dot-separated time of day, as exported by the source database.
DOTTED_CLOCK = r"(\d{2})\.(\d{2})\.(\d{2})(\.\d+)?"

_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
_YEAR = r"(?!0000)\d{4}"
_HOUR_24 = r"(?:[01]\d|2[0-3])"
_HOUR_12 = r"(?:0[1-9]|1[0-2])"
_MINUTES_SECONDS = r"(?:\.[0-5]\d\.|:[0-5]\d:)[0-5]\d(?:\.\d{1,9})?"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"

_NAMED_MONTH_PATTERN = (
    rf"^\d\d-[A-Za-z]{{3}}-\d\d "
    rf"(?:{_HOUR_12}{_MINUTES_SECONDS} [APap][Mm]|{_HOUR_24}{_MINUTES_SECONDS})\z"
)
_DAY_FIRST_PATTERN = rf"^\d\d/\d\d/{_YEAR} {_HOUR_24}{_MINUTES_SECONDS}\z"
_YEAR_FIRST_PATTERN = rf"^{_ISO_DATE} {_HOUR_24}{_MINUTES_SECONDS}\z"
_STORED_TIME_PATTERN = rf"^{_ISO_DATE} {_HOUR_24}:[0-5]\d:[0-5]\d\z"
_ISO_TIME_PATTERN = _STORED_TIME_PATTERN.replace(" ", "T")

_SLOT_ORIGIN = "TIMESTAMP_NTZ '0001-01-01'"

# The epoch of spreadsheet serial dates; the bounds cover years 1 to 9999.
_SERIAL_ORIGIN = "1899-12-30"
_SERIAL_BOUNDS = (-693593, 2958465.99999999)


def normalise_clock(text: Column | str) -> Column:
    """Convert every dot-separated time in `text` to colons, preserving fractional seconds."""
    return regexp_replace(text, DOTTED_CLOCK, "$1:$2:$3$4")


def parse_export_time(column: str) -> Column:
    """Parse the export time in `column`, truncated to microseconds; return null if invalid.

    The text must be exactly a date, one space and a time. The date is ``dd-MMM-yy`` (years 2000
    to 2099), ``dd/MM/yyyy`` or ``yyyy-MM-dd``. The time uses dots or colons and up to nine
    fractional digits; after ``dd-MMM-yy`` it may be in 12-hour format. The format is never
    inferred from other rows, so a value parses the same way in every batch.
    """
    quoted_column = quoted(column)

    def int_sql(start: int, digits: int = 2) -> str:
        return f"int(substr({quoted_column}, {start}, {digits}))"

    def seconds_sql(start: int) -> str:
        return f"cast(substring_index(substr({quoted_column}, {start}, 9), ' ', 1) AS decimal(16, 6))"

    month = f"find_in_set(upper(substr({quoted_column}, 4, 3)), '{_MONTHS}')"
    hour = f"""CASE upper(substr({quoted_column}, -2)) WHEN 'PM' THEN {int_sql(11)} % 12 + 12
        WHEN 'AM' THEN {int_sql(11)} % 12 ELSE {int_sql(11)} END"""
    time_fields = int_sql(12), int_sql(15), seconds_sql(18)
    fields_by_pattern = {
        _NAMED_MONTH_PATTERN: (
            f"2000 + {int_sql(8)}",
            month,
            int_sql(1),
            hour,
            int_sql(14),
            seconds_sql(17),
        ),
        _DAY_FIRST_PATTERN: (int_sql(7, 4), int_sql(4), int_sql(1), *time_fields),
        _YEAR_FIRST_PATTERN: (int_sql(1, 4), int_sql(6), int_sql(9), *time_fields),
    }
    cases = (
        f"WHEN {quoted_column} RLIKE r'{pattern}' THEN try_make_timestamp_ntz({', '.join(fields)})"
        for pattern, fields in fields_by_pattern.items()
    )
    return expr(f"CASE {' '.join(cases)} END")


def matches_stored_format(column: str) -> Column:
    """Check whether `column` matches the stored time format. Only a cast validates the date."""
    return col(column).rlike(_STORED_TIME_PATTERN)


def parse_stored_time(column: str) -> Column:
    """Strictly parse the stored time in `column`; return null if invalid."""
    return when(matches_stored_format(column), col(column).try_cast("timestamp_ntz"))


def parse_iso_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp; return null if invalid."""
    return when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_iso_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date; return null if invalid."""
    return when(text.rlike(rf"^{_ISO_DATE}\z"), text.try_cast("date"))


def from_serial_days(days: Column) -> Column:
    """Convert a spreadsheet serial date to the nearest millisecond; return null if out of range."""
    milliseconds = F.round(days * 86_400_000).cast("bigint")
    elapsed = expr("INTERVAL '0.001' SECOND") * milliseconds
    origin = expr(f"TIMESTAMP_NTZ '{_SERIAL_ORIGIN}'")
    return when(days.between(*_SERIAL_BOUNDS), origin + elapsed)


def format_stored_time(timestamp: Column) -> Column:
    """Format `timestamp` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring(timestamp.cast("string"), 1, 19)


def format_iso_time(timestamp: Column) -> Column:
    """Format a timestamp or stored time string as ``yyyy-MM-ddTHH:mm:ss``."""
    return translate(format_stored_time(timestamp), " ", "T")


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock microseconds from `start` to `end`, negative if `end` is earlier."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def time_slot(column: str, slot_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp in `column`."""
    return expr(f"bigint({quoted(column)} - {_SLOT_ORIGIN}) div {slot_seconds}")


def slot_start(slot: Column, slot_seconds: int) -> Column:
    """Return the start timestamp of a `time_slot` bucket."""
    return expr(_SLOT_ORIGIN) + expr(f"INTERVAL {slot_seconds} SECONDS") * slot
