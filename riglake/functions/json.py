"""Parse, inspect and rewrite schemaless JSON documents.

Documents are parsed into Spark ``variant`` values, which preserve the JSON type of every field. The recorders
write unquoted ``NaN``, ``Infinity`` and ``-Infinity``; these are accepted and parsed as doubles.
"""

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    concat,
    exists,
    from_json,
    get,
    is_variant_null,
    lit,
    ltrim,
    map_entries,
    map_values,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from riglake.functions.numbers import all_of, is_finite
from riglake.functions.text import count_occurrences

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "broken",
}
# Randomized so that it cannot collide with a key in an input document.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches an unquoted non-finite number, or a number whose exponent may overflow a double.
_NON_FINITE_CANDIDATE_PATTERN = r"NaN|-?Infinity|-?[0-9.]++[eE]\+?[0-9]{3,}+"
# Tokenizes JSON into non-finite candidates and the spans between them, without splitting strings or other numbers.
_TOKEN_PATTERN = rf'{_NON_FINITE_CANDIDATE_PATTERN}|(?:[^"NI0-9-]++|{_STRING_PATTERN}|(?!{_NON_FINITE_CANDIDATE_PATTERN})[-+.eE0-9]++)++'
# Spark's parser also accepts INF and +Infinity, which none of our JSON writers produce.
_UNSUPPORTED_INFINITY_PATTERN = (
    rf'\A(?:[^"I+]++|{_STRING_PATTERN}|Infinity|\+(?!I))*+[I+]'
)


def read_document(text: Column, keys: Iterable[str] | None = None) -> Column:
    """Parse JSON into a struct of ``status`` (ok, unreadable, invalid_json or not_object) and ``document`` (if ok).

    The document is a variant or, if ``keys`` is given, a struct with one variant per requested top-level key.
    Other values are then validated but not materialized, which is up to three times as fast.

    Spark ignores trailing content after the first value and continues after an error inside a field. To detect
    both, the text is wrapped in an array whose next element must be a sentinel, inside an object parsed with a
    corrupt-record column.
    """
    object_type = (
        "variant"
        if keys is None
        else f"struct<{','.join(f'`{key}`:variant' for key in (*keys, _SENTINEL))}>"
    )
    object_key = f"{_SENTINEL}_object"
    other_key = f"{_SENTINEL}_other"
    is_object = ltrim(text, lit(" \t\r\n")).startswith("{")
    prefix = when(is_object, f'{{"{object_key}":[').otherwise(f'{{"{other_key}":[')
    wrapped = concat(prefix, text, lit(f',{{"{_SENTINEL}":0}}]}}'))
    schema = (
        f"{object_key} array<{object_type} >, {other_key} array<variant>, broken string"
    )
    has_unsupported_infinity = (
        text.contains("I")
        & (text.contains("INF") | text.contains("+I"))
        & text.rlike(_UNSUPPORTED_INFINITY_PATTERN)
    )

    def has_sentinel(items: Column, item_type: str) -> Column:
        sentinel = (
            field(get(items, 1), _SENTINEL)
            if item_type == "variant"
            else get(items, 1)[_SENTINEL]
        )
        return sentinel.isNotNull()

    def unwrap(wrapper: Column) -> Column:
        def build_result(status: str, document: Column | None = None) -> Column:
            return struct(lit(status).alias("status"), lit(document).alias("document"))

        return (
            when(wrapper.isNull(), build_result("unreadable"))
            .when(
                wrapper["broken"].isNotNull() | has_unsupported_infinity,
                build_result("invalid_json"),
            )
            .when(
                has_sentinel(wrapper[object_key], object_type),
                build_result("ok", get(wrapper[object_key], 0)),
            )
            .when(
                has_sentinel(wrapper[other_key], "variant"), build_result("not_object")
            )
            .otherwise(build_result("invalid_json"))
        )

    return let(from_json(wrapped, schema, _PARSER_OPTIONS), unwrap)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once regardless of how often it is referenced."""
    return get(transform(array(value), body), 0)


def cast(value: Column, data_type: str) -> Column:
    """Cast a variant to the given type, returning null if the cast fails."""
    return try_variant_get(value, "$", data_type)


def field(document: Column, path: str, data_type: str = "variant") -> Column:
    """Extract the value at a dotted path of unquoted keys, or null if the path is missing or the cast fails."""
    return try_variant_get(document, f"$.{path}", data_type)


def members(value: Column) -> Column:
    """Return a JSON object as a map of variants, or null for any other type."""
    return cast(value, "map<string,variant>")


def elements(value: Column) -> Column:
    """Return a JSON array as an array of variants, or null for any other type."""
    return cast(value, "array<variant>")


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_numeric(variant_type: Column) -> Column:
    """Check whether a ``schema_of_variant`` result is one of the types used for JSON numbers."""
    return substring_index(variant_type, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE")


def kind(value: Column) -> Column:
    """Return the JSON type name: object, array, string, boolean, number or null. Non-finite numbers map to "null"."""
    variant_type = schema_of_variant(value)
    return (
        when(members(value).isNotNull(), "object")
        .when(elements(value).isNotNull(), "array")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(is_finite(cast(value, "double")), "number")
        .otherwise("null")
    )


def _may_hold_non_finite(text: Column) -> Column:
    return (
        text.contains("NaN")
        | text.contains("Infinity")
        | text.rlike(r"[eE]\+?[0-9]{3,}+\s*[,\]}]")
    )


def _replace_non_finite(text: Column, replacement: str) -> Column:
    def replace_token(token: Column) -> Column:
        is_non_finite = token.rlike(
            rf"\A(?:{_NON_FINITE_CANDIDATE_PATTERN})\z"
        ) & ~is_finite(token.try_cast("double"))
        return when(is_non_finite, replacement).otherwise(token)

    return array_join(
        transform(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), replace_token), ""
    )


def null_non_finite(text: Column) -> Column:
    """Replace unquoted non-finite numbers in valid JSON text with null, leaving strings and keys unchanged."""
    return when(
        _may_hold_non_finite(text), _replace_non_finite(text, "null")
    ).otherwise(text)


def count_non_finite(text: Column) -> Column:
    """Count the numbers that :func:`null_non_finite` replaces, excluding those overridden by a duplicate key."""
    marked_json = compact(_replace_non_finite(text, f'"{_SENTINEL}"'))
    return when(
        _may_hold_non_finite(text), regexp_count(marked_json, lit(_SENTINEL))
    ).otherwise(0)


def normalize_json(text: Column) -> Column:
    """Replace non-finite numbers with null and deduplicate keys in valid JSON text."""
    return let(null_non_finite(text), without_repeated_keys)


def compact(text: Column) -> Column:
    """Canonicalize standard JSON text: sort keys, remove whitespace and unescape non-ASCII characters."""
    return to_json(try_parse_json(text))


def squeezed(text: Column) -> Column:
    """Minify standard JSON by removing whitespace and unnecessary escapes, preserving key order and number formats."""

    def normalize_escapes(token: Column) -> Column:
        return when(token.contains("\\"), compact(token)).otherwise(token)

    minified = regexp_replace(text, rf'((?:[^"\s]++|{_STRING_PATTERN})*+)\s*+', "$1")
    unescaped = array_join(
        transform(
            regexp_extract_all(minified, lit(f'{_STRING_PATTERN}|[^"]++'), 0),
            normalize_escapes,
        ),
        "",
    )
    return when(text.contains("\\u") | text.contains("\\/"), unescaped).otherwise(
        minified
    )


def without_repeated_keys(text: Column) -> Column:
    """Deduplicate keys in standard JSON text, keeping the last value. Text without duplicates is unchanged.

    Duplicates are detected by comparing quote counts, since the compact form drops the duplicate key's quotes.
    """
    quote_count = count_occurrences(text, '"') + count_occurrences(text, r"\u0022")
    return let(
        compact(text),
        lambda deduped: when(
            count_occurrences(deduped, '"') == quote_count, text
        ).otherwise(deduped),
    )


def written_members(text: Column) -> Column:
    """Return a standard JSON object's top-level entries in order, as structs of ``key`` and JSON-encoded ``value``.

    Values are copied as text because serializing them from variants would sort their keys and turn 30.0 into 30.
    """

    def build_entry(raw_entry: Column, parsed_value: Column) -> Column:
        was_decoded = raw_entry["value"].isNull() | (
            schema_of_variant(parsed_value) == "STRING"
        )
        value = when(was_decoded, to_json(parsed_value)).otherwise(raw_entry["value"])
        return struct(raw_entry["key"].alias("key"), value.alias("value"))

    string_map, variant_map = (
        from_json(text, f"map<string,{value_type}>")
        for value_type in ("string", "variant")
    )
    return zip_with(map_entries(string_map), map_values(variant_map), build_entry)


def filter_keys(text: Column, keep: Callable[[Column], Column]) -> Column:
    """Filter a standard JSON object's top-level keys with the ``keep`` predicate and return it as JSON text."""

    def serialize_entry(entry: Column) -> Column:
        return concat(to_json(entry["key"].cast("variant")), lit(":"), entry["value"])

    def deduplicate_and_serialize(entries: Column) -> Column:
        deduped = F.filter(
            entries,
            lambda entry, index: array_position(entries["key"], entry["key"])
            == index + 1,
        )
        return concat(
            lit("{"),
            array_join(transform(reverse(deduped), serialize_entry), ","),
            lit("}"),
        )

    filtered_entries = F.filter(written_members(text), lambda entry: keep(entry["key"]))
    return let(reverse(filtered_entries), deduplicate_and_serialize)


def contains(value: Column, pattern: object) -> Column:
    """Check whether a variant contains ``pattern``, a JSON value represented as a Python object.

    Containment is recursive. An object must have every pattern key, with a value that contains the pattern's
    value. For arrays, every pattern element must be contained in some array element. Scalars must match in
    both JSON type and value. A non-match may return null instead of false.
    """
    if isinstance(pattern, dict):
        return let(
            members(value),
            lambda entries: entries.isNotNull()
            & all_of(
                contains(try_element_at(entries, lit(key)), subpattern)
                for key, subpattern in pattern.items()
            ),
        )
    if isinstance(pattern, list):
        return let(
            elements(value),
            lambda items: items.isNotNull()
            & all_of(_any_contains(items, subpattern) for subpattern in pattern),
        )
    if pattern is None:
        return is_variant_null(value)
    variant_type = schema_of_variant(value)
    if isinstance(pattern, bool):
        return (variant_type == "BOOLEAN") & (cast(value, "boolean") == pattern)
    if isinstance(pattern, str):
        return (variant_type == "STRING") & (cast(value, "string") == pattern)
    if isinstance(pattern, int) and abs(pattern) >= 2**53:
        return is_numeric(variant_type) & (cast(value, "string") == str(pattern))
    return is_numeric(variant_type) & (cast(value, "double") == float(pattern))


def _any_contains(items: Column, pattern: object) -> Column:
    return exists(items, lambda item: contains(item, pattern))
