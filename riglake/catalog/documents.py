"""Validate scanned metadata files and extract their sessions and devices.

Parsing has two steps. :func:`parse_files` extracts the raw values of selected keys from every file. Converting
them to typed columns is more expensive, so it is deferred until the rows have been deduplicated by key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    lit,
    map_entries,
    struct,
    transform,
    when,
    zeroifnull,
)

from riglake.functions import json
from riglake.functions.convert import (
    is_truthy,
    to_instant,
    to_label,
    to_number,
    to_string,
    to_whole_number,
)
from riglake.functions.names import folder_name
from riglake.functions.text import null_if_empty
from riglake.operators.documents import top_level_keys, value_at, with_document
from riglake.sources.layers import is_metadata_file

FILE_COLUMNS = ("scanned_at", "file_path", "layer", "mtime")

# Maps each typed session column to its JSON path and conversion function.
SESSION_FIELDS = {
    "scenario": ("scenario", to_label),
    "start_time": ("start_time", to_instant),
    "end_time": ("end_time", to_instant),
    "trigger_time": ("trigger_time", to_instant),
    "duration_seconds": ("duration_seconds", to_number),
    "failed": ("failed", is_truthy),
    "video_width": ("video_config.width", to_whole_number),
    "video_height": ("video_config.height", to_whole_number),
    "video_fps": ("video_config.fps", to_number),
}
SESSION_SOURCE_KEYS = top_level_keys(path for path, _ in SESSION_FIELDS.values())


@dataclass(frozen=True)
class DeviceKind:
    """A device kind and the fields of its entries. Each kind has its own JSON object in the document."""

    name: str
    fields: tuple[str, ...]

    @property
    def plural(self) -> str:
        return f"{self.name}s"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    def entries(self, fields: Sequence[str]) -> Column:
        """Return a document's devices as a map from key to the raw ``fields``. Non-object entries map to null."""
        entry_type = f"struct<{','.join(f'{field}:variant' for field in fields)}>"
        return json.cast(value_at(self.plural), f"map<string,{entry_type} >")

    @cached_property
    def typed_columns(self) -> dict[str, Column]:
        """Column expressions that convert the raw fields from :func:`explode_devices` to labels."""
        return {field: to_label(col(field)) for field in self.fields}


CAMERA = DeviceKind("camera", ("name", "position", "serial"))
TRACKER = DeviceKind("tracker", ("serial", "model"))
DEVICE_KINDS = (CAMERA, TRACKER)
DEVICE_SOURCE_KEYS = tuple(kind.plural for kind in DEVICE_KINDS)


def discover_metadata_files(files: DataFrame) -> DataFrame:
    """Filter a listing to metadata files, defaulting ``mtime`` to 0 when the server did not report one."""
    return files.filter(is_metadata_file(col("file_path"))).withColumn(
        "mtime", zeroifnull("mtime")
    )


def parse_files(files: DataFrame, *keys: str) -> DataFrame:
    """Return one row per metadata file with its text, ``status`` and, if valid, its session ID and raw ``keys``."""
    parsed = with_document(
        discover_metadata_files(files), "file_text", ("session_id", *keys)
    )
    return parsed.select(
        *FILE_COLUMNS, "status", _derive_session_id(), "file_text", "document"
    )


@cache
def _derive_session_id() -> Column:
    session_id = coalesce(
        null_if_empty(to_string(value_at("session_id"))), folder_name(col("file_path"))
    )
    return when(col("status") == "ok", session_id).alias("session_id")


@cache
def session_columns() -> dict[str, Column]:
    """Return the typed session columns. Cached because building them takes many JVM calls and every sync needs them."""
    typed_columns = {
        name: convert(value_at(path))
        for name, (path, convert) in SESSION_FIELDS.items()
    }
    return typed_columns | {
        "source_path": col("file_path"),
        "metadata_json": json.normalize_json(col("file_text")),
    }


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("status") == "ok")


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the files that have no valid document, with the rejection ``reason``."""
    return parsed.filter(col("status") != "ok").select(
        *FILE_COLUMNS, col("status").alias("reason")
    )


def normalize_documents(parsed: DataFrame) -> DataFrame:
    """Normalize each file's document to standard JSON and count the non-finite numbers that were replaced."""
    text = when(col("status") == "ok", col("file_text"))
    return parsed.select(
        *FILE_COLUMNS,
        "status",
        "session_id",
        json.normalize_json(text).alias("metadata_json"),
        when(text.isNotNull(), json.count_non_finite(text)).alias("replaced_numbers"),
    )


def flatten_files(files: DataFrame) -> DataFrame:
    """Return one row per metadata file with all the session columns and device arrays the catalog needs."""
    parsed = parse_files(files, *SESSION_SOURCE_KEYS, *DEVICE_SOURCE_KEYS)
    return parsed.withColumns(_build_flattened_columns()).drop("file_text", "document")


@cache
def _build_flattened_columns() -> dict[str, Column]:
    def build_device_array(kind: DeviceKind) -> Column:
        def to_device_struct(entry: Column) -> Column:
            fields = (
                to_label(entry["value"][field]).alias(field) for field in kind.fields
            )
            return struct(entry["key"].alias(kind.key), *fields)

        entries = map_entries(kind.entries(kind.fields))
        return transform(
            F.filter(entries, lambda entry: entry["value"].isNotNull()),
            to_device_struct,
        )

    session_exprs = {
        name: when(col("status") == "ok", value)
        for name, value in session_columns().items()
    }
    return session_exprs | {
        kind.plural: build_device_array(kind) for kind in DEVICE_KINDS
    }


def explode_devices(files: DataFrame, kind: DeviceKind) -> DataFrame:
    """Return one row per valid file and device of the given kind, with the device's key and raw fields."""
    entry = explode_outer(kind.entries(kind.fields)).alias(kind.key, "entry")
    return (
        parse_files(files, kind.plural)
        .select(*FILE_COLUMNS, "session_id", entry)
        .filter(col("entry").isNotNull())
        .select(*FILE_COLUMNS, "session_id", kind.key, "entry.*")
    )


@cache
def slots(*fields: str) -> Column:
    """Return all of a document's devices as an array of structs with ``device_kind``, ``slot`` and the raw ``fields``."""

    def build_slot_array(kind: DeviceKind) -> Column:
        def to_slot_struct(entry: Column) -> Column:
            values = (entry["value"][field].alias(field) for field in fields)
            return struct(
                lit(kind.name).alias("device_kind"), entry["key"].alias("slot"), *values
            )

        entries = coalesce(map_entries(kind.entries(fields)), array())
        return transform(
            F.filter(entries, lambda entry: entry["value"].isNotNull()), to_slot_struct
        )

    return concat(*map(build_slot_array, DEVICE_KINDS))
