"""Operators over a column of JSON documents."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    map_entries,
    regexp_count,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
)

from riglake.functions import json

_NODES_SCHEMA = "array<struct<path:string,depth:int,value:variant>>"


def with_document(
    df: DataFrame, text: str, keys: tuple[str, ...] | None = None
) -> DataFrame:
    """Add the ``status`` and ``document`` columns from :func:`json.read_document`, parsing each row only once."""
    parsed_df = df.withColumn("_parsed", _parse_document(text, keys))
    # Unpack with a generator, because Catalyst would inline the parse expression into every filter on a plain column.
    return parsed_df.select("*", inline_outer(array("_parsed"))).drop("_parsed")


@cache
def _parse_document(text: str, keys: tuple[str, ...] | None) -> Column:
    return json.read_document(col(text), keys)


def top_level_keys(paths: Iterable[str]) -> tuple[str, ...]:
    """Return the distinct top-level keys that must be parsed to resolve the given dotted paths."""
    return tuple(dict.fromkeys(path.partition(".")[0] for path in paths))


def value_at(path: str) -> Column:
    """Return the variant at a dotted path in a ``document`` that was parsed with ``keys``."""
    key, _, subpath = path.partition(".")
    value = col("document")[key]
    return json.field(value, subpath) if subpath else value


def explode_members(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``document`` into one row per top-level entry, with ``keep_cols``, ``key`` and the variant ``value``."""
    return documents.select(
        *keep_cols, explode(json.members(col("document"))).alias("key", "value")
    )


def explode_leaves(documents: DataFrame, text: str, *keep_cols: str) -> DataFrame:
    """Flatten ``document`` into one row per leaf, with ``keep_cols``, JSON pointer ``path``, ``depth`` and ``value``.

    Leaves are scalars, nulls and empty containers. The breadth-first traversal runs inside a single ``aggregate``,
    so it needs neither a job per level nor a depth limit: the number of opening brackets bounds the nesting depth.
    """
    bracket_count = regexp_count(text, lit(r"[\[{]"))
    top_level_nodes = _child_nodes(lit(""), col("document"), lit(1))
    initial_state = struct(
        top_level_nodes.alias("open"), array().cast(_NODES_SCHEMA).alias("leaves")
    )
    leaves = aggregate(
        sequence(lit(1), bracket_count),
        initial_state,
        _expand_level,
        lambda state: state["leaves"],
    )
    return documents.select(*keep_cols, inline(leaves))


def _child_nodes(path: Column, value: Column, depth: Column) -> Column:
    """Return a value's direct children, or an empty array for a leaf."""

    def make_node(segment: Column, child_value: Column) -> Column:
        return struct(concat(path, lit("/"), segment), depth, child_value)

    def escape_key(key: Column) -> Column:
        return replace(replace(key, lit("~"), lit("~0")), lit("/"), lit("~1"))

    members = transform(
        map_entries(json.members(value)),
        lambda kv: make_node(escape_key(kv["key"]), kv["value"]),
    )
    elements = transform(
        json.elements(value), lambda item, index: make_node(index.cast("string"), item)
    )
    return coalesce(
        members.cast(_NODES_SCHEMA),
        elements.cast(_NODES_SCHEMA),
        array().cast(_NODES_SCHEMA),
    )


def _expand_level(state: Column, depth: Column) -> Column:
    """Expand the ``open`` frontier: move childless nodes to ``leaves`` and replace the rest with their children."""

    def build_next_state(child_arrays: Column) -> Column:
        new_leaves = F.filter(
            state["open"], lambda _, index: size(get(child_arrays, index)) == 0
        )
        return struct(
            flatten(child_arrays).alias("open"),
            concat(state["leaves"], new_leaves).alias("leaves"),
        )

    children = transform(
        state["open"], lambda node: _child_nodes(node["path"], node["value"], depth + 1)
    )
    return when(size(state["open"]) == 0, state).otherwise(
        json.let(children, build_next_state)
    )
