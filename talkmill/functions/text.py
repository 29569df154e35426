"""Cleaning of user ids, console fields and message texts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    expr,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

# The straight and curly double quotes that consoles and spreadsheets put around values.
QUOTES = '"“”'

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spark has no built-in Unicode normalisation function, so use the ICU library bundled with it.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def user_id() -> Column:
    """Return the raw ``sender_id`` as the user id, or null if it is null or empty."""
    return expr("nullif(sender_id, '')")


def remove_quotes(text: Column | str) -> Column:
    """Remove all straight and curly double quotes from `text`."""
    return regexp_replace(text, f"[{QUOTES}]", "")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace from `text`."""
    return btrim(text, lit(WHITE_SPACE))


def clean_id(sender: Column | str = "sender_id") -> Column:
    """Return the canonical sender id, without quotes or padding, or null if that is empty."""
    return nullif(strip_whitespace(remove_quotes(sender)), lit(""))


def normalise_phrase(column: str) -> Column:
    """Normalise the message in `column` so that its variants compare equal.

    Applies Unicode NFC, lowercases and collapses whitespace. Null becomes an empty string.
    """
    # Few messages have irregular whitespace, and a substring check is much cheaper than the regex.
    needs_collapse = " OR ".join(
        f"contains({column}, '{sep}')" for sep in ("  ", r"\t", r"\r", r"\n")
    )
    collapsed = expr(
        rf"if({needs_collapse}, regexp_replace({column}, '[ \t\r\n]+', ' '), {column})"
    )
    return trim(lower(_normalise_unicode("compose", collapsed)))


def remove_accents(column: str) -> Column:
    """Strip accents from the message in `column` and lowercase it."""
    decomposed = _normalise_unicode("decompose", column)
    return lower(regexp_replace(decomposed, "[̀-ͯ]+", ""))


def words(column: str) -> Column:
    """Tokenise the full message in `column` into distinct lowercase words without accents."""
    word_pattern = lit(r"[\p{L}\p{M}\p{N}]+")
    return array_distinct(regexp_extract_all(remove_accents(column), word_pattern, 0))


def _normalise_unicode(method: str, text: Column | str) -> Column:
    """Normalise `text` with ICU, skipping the reflection call for ASCII (already normalised).

    The call blocks predicate pushdown, so callers should filter first.
    """
    non_null_text = coalesce(text, lit(""))
    normalised = java_method(lit(_NORMALIZER), lit(method), non_null_text, lit(False))
    is_ascii = length(non_null_text) == octet_length(non_null_text)
    return when(is_ascii, non_null_text).otherwise(normalised)
