"""Helpers for parsing session names and file paths and for ranking layers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    lit,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from riglake.functions.text import parse_timestamp, is_full_match
from riglake.schemas import LAYERS

# Recorders name each session after its start time: session_YYYYMMDD_HHMMSS.
SESSION_PREFIX = "session_"
SESSION_NAME_PATTERN = r"session_(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})"


def is_valid_session_folder(folder: Column) -> Column:
    """Check whether a folder name exactly matches the recorder format, as required to ingest its samples."""
    return is_full_match(folder, SESSION_NAME_PATTERN)


def is_listable_folder(folder: Column) -> Column:
    """Check whether a folder belongs in the metadata listing, which also includes copies such as ``..._bis``."""
    return folder.startswith(SESSION_PREFIX)


def session_folder(session_id: str) -> str:
    """Return the upload folder name for a session ID given with or without its prefix."""
    return SESSION_PREFIX + session_id.removeprefix(SESSION_PREFIX)


def capture_date(session_id: Column) -> Column:
    """Parse the capture date from a session ID, returning null if the format or date is invalid."""
    year = substring(session_id, 9, 4)
    month = substring(session_id, 13, 2)
    day = substring(session_id, 15, 2)
    return when(
        is_valid_session_folder(session_id) & (year != "0000"),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def parse_capture_start(session_id: Column) -> Column:
    """Parse the start timestamp from a session ID, returning null if the format or timestamp is invalid."""
    iso_timestamp = regexp_replace(
        session_id, SESSION_NAME_PATTERN, "$1-$2-$3T$4:$5:$6"
    )
    return when(is_valid_session_folder(session_id), parse_timestamp(iso_timestamp))


def folder_name(path: Column) -> Column:
    """Return the name of a file's parent folder."""
    return substring_index(substring_index(path, "/", -2), "/", 1)


def layer_rank(layer: Column) -> Column:
    """Return the layer's rank, from 1 (inbox) to 4 (gold), or 0 for an unknown layer."""
    return array_position(lit(list(LAYERS)), layer)


def highest_layer_first() -> list[Column]:
    """Return sort expressions that order ``layer`` from gold down to inbox, then unknown layers by name."""
    return [layer_rank(col("layer")).desc(), col("layer").asc()]
