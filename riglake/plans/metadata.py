"""Queries over the raw metadata documents."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from riglake.metadata import export, listing, profile, search
from riglake.plans import examples
from riglake.plans.inputs import InputData, Inputs
from riglake.scratch import new_scratch_path


def _documents(spark: SparkSession, data: InputData) -> DataFrame:
    return listing.get_session_documents(Inputs(spark, data).uploads)


def metadata_listing(spark: SparkSession, data: InputData) -> DataFrame:
    """List uploaded sessions with their metadata, newest first, reporting missing or malformed files as errors."""
    return listing.list_folders(Inputs(spark, data).uploads)


def session_metadata_lookup(
    spark: SparkSession,
    data: InputData,
    session_ids: Sequence[str] = examples.LOOKUP_IDS,
) -> DataFrame:
    """Return the metadata of each requested session, or the reason it cannot be read."""
    return listing.lookup_metadata(Inputs(spark, data).uploads, session_ids)


def metadata_key_inventory(spark: SparkSession, data: InputData) -> DataFrame:
    """List all top-level metadata keys with their session counts."""
    return profile.build_key_inventory(_documents(spark, data))


def metadata_value_profile(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the type, size and a short preview of every top-level metadata value."""
    return profile.profile_values(_documents(spark, data))


def metadata_leaves(spark: SparkSession, data: InputData) -> DataFrame:
    """Flatten nested metadata of any depth into leaf values and their paths."""
    return profile.profile_leaves(_documents(spark, data))


def metadata_search(
    spark: SparkSession,
    data: InputData,
    terms: Sequence[str] = examples.FOLDER_SEARCHES,
) -> DataFrame:
    """Search session folder names and metadata for each term, ignoring case."""
    return search.search_folders(Inputs(spark, data).uploads, terms)


def metadata_search_top20(
    spark: SparkSession, data: InputData, term: str = examples.QUICK_SEARCH
) -> DataFrame:
    """Return the 20 most recent sessions whose metadata contains ``term``."""
    return search.quick_search(Inputs(spark, data).uploads, term)


def metadata_keys_search(
    spark: SparkSession,
    data: InputData,
    terms: Sequence[str] = examples.ENTRY_SEARCHES,
    session_id: str | None = None,
) -> DataFrame:
    """Search top-level metadata keys and values for each term, optionally within a single session."""
    return search.search_entries(Inputs(spark, data).uploads, terms, session_id)


def metadata_containment(
    spark: SparkSession, data: InputData, patterns: Sequence[object] = examples.PATTERNS
) -> DataFrame:
    """For each JSON pattern, find the catalogued sessions whose document contains it."""
    return search.search_by_pattern(Inputs(spark, data).catalog.sessions, patterns)


def export_metadata_keys(
    spark: SparkSession,
    data: InputData,
    keys: Collection[str] = examples.EXPORT_KEYS,
    path: str | None = None,
) -> DataFrame:
    """Export the selected metadata keys of every session to a new folder as JSON Lines, then read them back."""
    path = path or new_scratch_path(spark, "export")
    export.write_selections(export.select_keys(_documents(spark, data), keys), path)
    return export.read_selections(spark, path)
