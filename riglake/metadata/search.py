"""Search metadata by text or by structure.

Text search is a literal, case-insensitive match against a document's compact JSON, which normalizes indentation
and escapes but preserves the file's key order. Multiple terms are evaluated in a single pass over the documents.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    inline_outer,
    lit,
    lower,
    try_parse_json,
    when,
)

from riglake.functions import json
from riglake.metadata.listing import (
    build_folder_rows,
    listing_order,
    get_session_documents,
)
from riglake.operators.numbering import take_top_n
from riglake.operators.rows import explode_matching_labels, with_computed_once
from riglake.sources.uploads import Uploads

QUICK_SEARCH_LIMIT = 20


@cache
def _searchable_json() -> Column:
    return json.let(
        json.let(col("json_text"), json.without_repeated_keys), json.squeezed
    )


def _matching(
    df: DataFrame, label_col: str, body: Column, terms: Sequence[str]
) -> DataFrame:
    """Emit each row once per term found in its space-separated label and body. ``search_no`` is 1-based."""
    searchable_df = with_computed_once(
        df, "_text", lower(concat(label_col, lit(" "), body))
    )
    predicates = {
        index: col("_text").contains(lower(lit(term.strip())))
        for index, term in enumerate(terms, 1)
    }
    return searchable_df.select(
        explode_matching_labels(predicates).alias("search_no"), *df.columns
    )


def search_folders(uploads: Uploads, terms: Sequence[str]) -> DataFrame:
    """Search folder names and their metadata (or metadata error) for each term. A blank term matches all folders."""
    body = coalesce(_searchable_json(), "metadata_error", lit(""))
    return _matching(build_folder_rows(uploads), "session_dir", body, terms).select(
        "search_no", "session_dir"
    )


def quick_search(
    uploads: Uploads, term: str, limit: int = QUICK_SEARCH_LIMIT
) -> DataFrame:
    """Search folder names and metadata, returning the newest ``limit`` matches. A blank term matches nothing."""
    body = coalesce(_searchable_json(), lit("{}"))
    matches = _matching(build_folder_rows(uploads), "session_dir", body, [term]).filter(
        lit(bool(term.strip()))
    )
    top_matches = take_top_n(
        matches.select("session_dir", "sort_key"), listing_order(), limit, "match_no"
    )
    return top_matches.select(col("match_no").cast("int"), "session_dir", "sort_key")


def search_entries(
    uploads: Uploads, terms: Sequence[str], session_id: str | None = None
) -> DataFrame:
    """Search top-level keys and values for each term. A null value is treated as an empty string."""
    members = inline_outer(json.let(_searchable_json(), json.written_members))
    entries = get_session_documents(uploads, session_id).select("session_dir", members)
    matches = _matching(
        entries,
        "key",
        when(col("value") == "null", '""').otherwise(col("value")),
        terms,
    )
    return matches.select("search_no", "session_dir", col("key").alias("meta_key"))


def search_by_pattern(
    catalog_sessions: DataFrame, patterns: Sequence[object]
) -> DataFrame:
    """Find the catalog sessions whose document contains each JSON pattern. ``pattern_no`` is 1-based."""
    parsed_df = with_computed_once(
        catalog_sessions, "document", try_parse_json("metadata_json")
    )
    predicates = {
        index: json.contains(col("document"), pattern)
        for index, pattern in enumerate(patterns, 1)
    }
    return parsed_df.select(
        explode_matching_labels(predicates).alias("pattern_no"),
        "layer",
        "session_id",
        "source_path",
    )
