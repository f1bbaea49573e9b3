"""Strict parsers for numeric, date and timestamp strings.

Spark's casts are more lenient than the recorders' formats: they parse ``5d`` as 5, ``2025`` as a date and
``12:00`` as noon today. Each parser here validates the format first and returns null if it does not match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    date_format,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    translate,
    when,
)
from pyspark.sql.types import DataType

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
INTEGER_PATTERN = r"[+-]?\d++"
DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?"
_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"

_MAX_WHITESPACE_CODE_POINT = 0x3000
WHITESPACE = "".join(
    filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def count_occurrences(text: Column, substring: str) -> Column:
    """Count the occurrences of a literal substring."""
    return octet_length(
        replace(text, lit(substring), lit(f"{substring} "))
    ) - octet_length(text)


def parse_number(text: Column, data_type: DataType | str = "double") -> Column:
    """Parse a decimal number with an optional exponent."""
    return when(is_full_match(text, DECIMAL_PATTERN), text.try_cast(data_type))


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse an optionally signed integer, returning null if it overflows ``data_type``."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return when(is_full_match(text, DAY_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column, *, needs_clock: bool = False) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset.

    The time component follows ``T`` or a space and is optional unless ``needs_clock`` is set.
    """
    time_pattern = rf"(?:[T ]{_TIME_PATTERN}(?:{_OFFSET_PATTERN})?)" + (
        "" if needs_clock else "?"
    )
    return when(
        is_full_match(text, DAY_PATTERN + time_pattern),
        coalesce(
            text.try_cast("timestamp"), _normalize_iso_time(text).try_cast("timestamp")
        ),
    )


def _normalize_iso_time(text: Column) -> Column:
    """Normalize the two ISO forms that Spark rejects: a decimal comma, and an offset after a time without seconds."""
    with_minutes = regexp_replace(text, r"(?<=[T ]\d\d)(?=[Z+-])", ":00")
    with_seconds = regexp_replace(with_minutes, r"(?<=[T ]\d\d:\d\d)(?=[Z+-])", ":00")
    return translate(with_seconds, ",", ".")


def format_year_month(date_col: Column | str) -> Column:
    """Format a date or timestamp as YYYY-MM."""
    return date_format(date_col, "yyyy-MM")
