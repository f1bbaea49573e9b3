"""List folder trees and read selected files on the executors.

Spark's file sources are a poor fit for incrementally syncing many small files. They hold the full listing on the
driver, skip empty folders and names that start with an underscore or a dot, fail the task on an unreadable
file, and cannot read only the files selected by a join. Here the listing is a DataFrame that expands by one
level per stage, and content is fetched afterwards for the rows that remain after filtering.

A ``location`` is an absolute path mounted on every executor, or a URI that ``pyarrow.fs`` can open.
"""

import logging
import os
import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, lit, sequence, when
from pyspark.sql.types import StringType, StructField, StructType

from riglake.operators.rows import create_local_df
from riglake.session import get_task_slots

log = logging.getLogger(__name__)

# Pickle task functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = "root string, path string, location string, is_folder boolean, size bigint, mtime double, error string"

UNLISTABLE = "unlistable"
UNDECODABLE_NAME = "undecodable_name"

_MAX_ENTRIES_PER_BATCH = 10_000
_MAX_CHARS_PER_BATCH = 16 * 1024 * 1024
_LOOK_AHEAD_BYTES = 4096


def list_tree(spark: SparkSession, roots: Mapping[str, str], levels: int) -> DataFrame:
    """Recursively list files and folders under the named roots, up to ``levels`` deep.

    ``root`` is the root's name, and ``path`` is relative to it with a leading slash. A missing folder yields no
    entries. A folder that cannot be listed, or that contains a non-UTF-8 name, yields an entry with an empty name,
    a null location and the corresponding ``error``.
    """
    root_entries = [
        (name, "", resolve_location(root), True, None, None, None)
        for name, root in roots.items()
    ]
    entries = create_local_df(spark, root_entries, ENTRY_SCHEMA).mapInArrow(
        partial(_expand_folders, 0), ENTRY_SCHEMA
    )
    for depth in range(1, levels):
        entries = _repartition_for_io(entries).mapInArrow(
            partial(_expand_folders, depth), ENTRY_SCHEMA
        )
    return entries.filter("path != ''")


def with_file_text(files: DataFrame) -> DataFrame:
    """Add ``file_text``: the contents of the file at ``location``, or null if it cannot be read as UTF-8."""
    return _with_file_text(_repartition_for_io(files))


def with_line_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split each file into byte ranges so that large files are read in parallel.

    Returns one row per range, with its ``start`` offset and the complete lines that begin in it as ``file_text``.
    The text is null if the lines cannot be read as UTF-8.
    """
    last_byte = greatest(col("size") - 1, lit(0))
    ranges = files.withColumn(
        "start", explode(sequence(lit(0), last_byte, lit(range_bytes)))
    )
    # Leave the last range open-ended in case the file has grown since it was listed.
    ranges = ranges.withColumn(
        "end", when(col("start") + range_bytes <= last_byte, col("start") + range_bytes)
    )
    return _with_file_text(_repartition_for_io(ranges, "start"))


def _with_file_text(df: DataFrame) -> DataFrame:
    return df.mapInArrow(
        _read_files,
        StructType([*df.schema.fields, StructField("file_text", StringType())]),
    )


def resolve_location(root: str) -> str:
    path = root.removeprefix("file://").removeprefix("file:")
    return root.rstrip("/") if "://" in path else os.path.abspath(path)


def _repartition_for_io(entries: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so Spark does not coalesce partitions: rows are small but each needs slow I/O."""
    return entries.repartition(get_task_slots(entries.sparkSession), "location", *keys)


class FileSystemCache:
    """Per-task cache with one connection per filesystem."""

    def __init__(self) -> None:
        self._remote: dict[str, tuple[fs.FileSystem, str]] = {}
        self._local = fs.LocalFileSystem()

    def resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        if location.startswith("/"):
            return self._local, location
        scheme, _, rest = location.partition("://")
        authority, _, path = rest.partition("/")
        base_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if base_uri not in self._remote:
            self._remote[base_uri] = fs.FileSystem.from_uri(base_uri)
        filesystem, base_path = self._remote[base_uri]
        return filesystem, f"{base_path.rstrip('/')}/{path}"

    def children(self, folder: Mapping[str, object]) -> Iterator[dict[str, object]]:
        error_entry = {
            "root": folder["root"],
            "path": f"{folder['path']}/",
            "is_folder": False,
        }
        filesystem, path = self.resolve(folder["location"])
        try:
            listing = filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
        except OSError as error:
            log.warning("cannot list %s: %s", folder["location"], error)
            yield error_entry | {"error": UNLISTABLE}
            return
        for info in listing:
            try:
                name = info.base_name
            except UnicodeDecodeError:
                yield error_entry | {"error": UNDECODABLE_NAME}
                continue
            yield {
                "root": folder["root"],
                "path": f"{folder['path']}/{name}",
                "location": f"{folder['location']}/{name}",
                "is_folder": info.type == fs.FileType.Directory,
                "size": info.size,
                "mtime": None if info.mtime_ns is None else info.mtime_ns / 1e9,
            }

    def text(
        self, location: str | None, start: int = 0, end: int | None = None
    ) -> str | None:
        """Read the lines that begin in the byte range ``[start, end)``."""
        if location is None:
            return None
        filesystem, path = self.resolve(location)
        try:
            with filesystem.open_input_file(path) as file:
                offset = _find_line_start(file, start)
                stop = file.size() if end is None else _find_line_start(file, end)
                return (
                    file.read_at(stop - offset, offset).decode()
                    if offset < stop
                    else ""
                )
        except (OSError, UnicodeDecodeError):
            return None


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        buffer = file.read_at(_LOOK_AHEAD_BYTES, offset - 1)
        if b"\n" in buffer:
            return offset + buffer.index(b"\n")
        offset += _LOOK_AHEAD_BYTES
    return min(offset, file.size())


def _expand_folders(
    depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all input entries, plus the children of the folders at ``depth``."""
    fs_cache = FileSystemCache()
    for batch in batches:
        yield batch
        folders = [
            row
            for row in batch.filter(batch["is_folder"]).to_pylist()
            if row["path"].count("/") == depth
        ]
        children = (child for folder in folders for child in fs_cache.children(folder))
        for rows in batched(children, _MAX_ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), batch.schema)


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()
    for batch in batches:
        texts, char_count = [], 0
        requests = batch.select(
            [
                name
                for name in ("location", "start", "end")
                if name in batch.schema.names
            ]
        )
        for rows_read, request in enumerate(requests.to_pylist(), start=1):
            texts.append(fs_cache.text(**request))
            char_count += len(texts[-1] or "")
            if char_count >= _MAX_CHARS_PER_BATCH or rows_read == batch.num_rows:
                rows = batch.slice(rows_read - len(texts), len(texts))
                yield rows.append_column(
                    "file_text", pa.array(texts, batch["location"].type)
                )
                texts, char_count = [], 0
