"""List upload folders and load their metadata documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    asc,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    map_keys,
    when,
)

from riglake.functions import json
from riglake.functions.convert import to_string
from riglake.functions.names import is_listable_folder, session_folder
from riglake.functions.text import null_if_empty
from riglake.operators.documents import value_at, with_document
from riglake.operators.numbering import with_row_number
from riglake.operators.rows import create_local_df
from riglake.schemas import METADATA_FILE
from riglake.scratch import Workspace
from riglake.sources.uploads import Uploads


def _parse_metadata_files(
    uploads: Uploads, predicate: Column, keys: tuple[str, ...] | None = None
) -> DataFrame:
    """Parse matching folders' metadata into session_dir and status, plus document and json_text if status is ok."""
    files = uploads.fetch(
        uploads.candidates.filter(predicate & (col("file_name") == METADATA_FILE))
    )
    json_text = when(
        col("status") == "ok", json.null_non_finite(col("file_text"))
    ).alias("json_text")
    return with_document(files, "file_text", keys).select(
        "session_dir", "status", "document", json_text
    )


def get_session_documents(uploads: Uploads, session_id: str | None = None) -> DataFrame:
    """Return metadata for one or all sessions, as a variant in ``document`` and standard JSON in ``json_text``."""
    folder = col("session_dir")
    predicate = (
        is_listable_folder(folder)
        if session_id is None
        else folder == session_folder(session_id)
    )
    return (
        _parse_metadata_files(uploads, predicate)
        .filter(col("status") == "ok")
        .drop("status")
    )


def build_folder_rows(uploads: Uploads) -> DataFrame:
    """Return one row per session folder with its ``json_text`` or ``metadata_error``, and its ``sort_key``."""
    is_listable = is_listable_folder(col("session_dir"))
    without_metadata = (
        uploads.candidates.filter(is_listable)
        .groupBy("session_dir")
        .agg(count_if(col("file_name") == METADATA_FILE).alias("files"))
        .filter(col("files") == 0)
        .select("session_dir", lit("missing").alias("status"))
    )
    with_metadata = _parse_metadata_files(uploads, is_listable, ("session_id",)).select(
        "session_dir",
        "status",
        "json_text",
        null_if_empty(to_string(value_at("session_id"))).alias("own_id"),
    )
    status = col("status")
    return with_metadata.unionByName(without_metadata, allowMissingColumns=True).select(
        "session_dir",
        "json_text",
        when(~status.isin("ok", "not_object"), status).alias("metadata_error"),
        coalesce("own_id", "session_dir").alias("sort_key"),
    )


def listing_order() -> list[Column]:
    """Return sort expressions that put the newest session first."""
    return [desc("sort_key"), asc("session_dir")]


def list_folders(uploads: Uploads) -> DataFrame:
    """List every session folder with its metadata or metadata error, numbered from newest to oldest."""
    folders = build_folder_rows(uploads).select(
        "session_dir",
        col("json_text").isNotNull().alias("has_metadata"),
        json.without_repeated_keys(col("json_text")).alias("metadata_json"),
        "metadata_error",
        "sort_key",
    )
    # Range partitioning samples its input first, so materialize to avoid reading and parsing the files twice.
    with Workspace(folders.sparkSession) as workspace:
        return with_row_number(
            workspace.materialize(folders), listing_order(), "list_position"
        )


def lookup_metadata(uploads: Uploads, session_ids: Sequence[str]) -> DataFrame:
    """Return the metadata or error status for each session ID. IDs may include or omit their prefix."""
    folders = {session_id: session_folder(session_id) for session_id in session_ids}
    requests = create_local_df(
        uploads.listing.sparkSession,
        folders.items(),
        "requested_id string, session_dir string",
    )
    metadata_df = _parse_metadata_files(
        uploads, col("session_dir").isin(*folders.values())
    ).select(
        "session_dir",
        "status",
        array_size(map_keys(json.members(col("document")))).alias("key_count"),
        json.without_repeated_keys(col("json_text")).alias("metadata_json"),
    )
    return (
        requests.join(metadata_df, "session_dir", "left")
        .fillna({"status": "missing"})
        .select("requested_id", *metadata_df.columns)
    )
