"""Convert JSON variant values to typed columns. Missing or invalid values return null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, rint, schema_of_variant, substring, when

from riglake.functions import json
from riglake.functions.numbers import is_finite
from riglake.functions.text import (
    parse_date,
    parse_timestamp,
    parse_integer,
    parse_number,
    is_full_match,
    strip,
)

# Boolean strings used by the source feeds, matched case-insensitively.
TRUE_STRINGS = ("true", "1", "yes", "y")
FALSE_STRINGS = ("false", "0", "no", "n")

# Integers that overflow bigint are stored as decimals, so they must be distinguished from values such as 30.0.
_LONG_INTEGER_PATTERN = r"-?\d{19,}"


def _cast_to_string(value: Column) -> Column:
    return json.cast(value, "string")


def to_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", _cast_to_string(value))


def to_label(value: Column) -> Column:
    """Convert a JSON string or integer to a string for use as a name or ID."""
    variant_type = schema_of_variant(value)
    is_long_integer = variant_type.startswith("DECIMAL") & is_full_match(
        _cast_to_string(value), _LONG_INTEGER_PATTERN
    )
    return when(
        variant_type.isin("STRING", "BIGINT") | is_long_integer, _cast_to_string(value)
    )


def to_number(value: Column) -> Column:
    """Convert a number (including unquoted NaN and Infinity) or a decimal string to a double."""
    is_number = json.is_numeric(schema_of_variant(value))
    return when(is_number, json.cast(value, "double")).otherwise(
        parse_number(strip(_cast_to_string(value)))
    )


def to_whole_number(value: Column) -> Column:
    """Convert to an int using :func:`to_number`, returning null for fractional or out-of-range values."""
    number = to_number(value)
    return when(number == rint(number), number.try_cast("int"))


def to_measure(value: Column) -> Column:
    """Convert a number, numeric string or boolean (1 or 0) to a double, returning null if it is not finite."""
    is_string = schema_of_variant(value) == "STRING"
    number = when(is_string, parse_number(strip(_cast_to_string(value)))).otherwise(
        json.cast(value, "double")
    )
    return when(is_finite(number), number)


def to_truncated_int(value: Column) -> Column:
    """Convert a number (truncated toward zero), integer string or boolean (1 or 0) to an int."""
    is_string = schema_of_variant(value) == "STRING"
    truncated = json.cast(value, "double").try_cast("int")
    return when(is_string, parse_integer(strip(_cast_to_string(value)))).otherwise(
        truncated
    )


def to_money(value: Column) -> Column:
    """Convert a number or decimal string to decimal(12,4) via its string form, rounding half away from zero."""
    return parse_number(strip(_cast_to_string(value)), "decimal(12,4)")


def to_flag(value: Column) -> Column:
    """Convert a JSON boolean or a recognized boolean string to a boolean. JSON numbers return null."""
    variant_type = schema_of_variant(value)
    normalized = lower(strip(_cast_to_string(value)))
    parsed_flag = when(normalized.isin(*TRUE_STRINGS), True).when(
        normalized.isin(*FALSE_STRINGS), False
    )
    return when(variant_type == "BOOLEAN", json.cast(value, "boolean")).when(
        variant_type == "STRING", parsed_flag
    )


def is_truthy(value: Column) -> Column:
    """Return false for missing, null, false, zero and empty values, otherwise true (even for the string "false")."""
    variant_type = schema_of_variant(value)
    return (
        when(json.is_missing(value), False)
        .when(variant_type == "STRING", _cast_to_string(value) != "")
        .when(json.is_numeric(variant_type), json.cast(value, "double") != 0)
        .otherwise(~_cast_to_string(value).isin("false", "[]", "{}"))
    )


def to_day(value: Column) -> Column:
    """Parse the YYYY-MM-DD prefix of a string as a date."""
    return parse_date(substring(_cast_to_string(value), 1, 10))


def to_instant(value: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp."""
    return parse_timestamp(_cast_to_string(value))
