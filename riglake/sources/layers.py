"""Storage layer scans. A scan is a file listing plus a function that fetches the text of selected files."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit

from riglake.functions.text import count_occurrences
from riglake.schemas import METADATA_FILE
from riglake.scratch import materialize
from riglake.sources.folders import list_tree, with_file_text
from riglake.storage import StoragePath

log = logging.getLogger(__name__)

# Maximum number of folders between a layer's root and a metadata file.
MAX_FOLDER_DEPTH = 8


@dataclass(frozen=True)
class LayerScan:
    """``listing`` has file_path, layer, scanned_at and mtime; ``fetch`` adds file_text to a subset of its rows.

    ``errors``, if available, contains the folders that could not be fully listed.
    """

    listing: DataFrame
    fetch: Callable[[DataFrame], DataFrame]
    errors: DataFrame | None = None

    def files(self) -> DataFrame:
        """Return the scan's metadata files with their text."""
        return self.fetch(self.listing.filter(is_metadata_file(col("file_path"))))


def has_metadata_name(file_path: Column) -> Column:
    return file_path.endswith(f"/{METADATA_FILE}") | (file_path == METADATA_FILE)


def is_metadata_file(file_path: Column) -> Column:
    """Return whether a ``/<layer>/<folders>/<file>`` path is a metadata file within ``MAX_FOLDER_DEPTH``."""
    return has_metadata_name(file_path) & (
        count_occurrences(file_path, "/") <= MAX_FOLDER_DEPTH + 2
    )


def scan_folders(
    spark: SparkSession, roots: Mapping[str, str], scanned_at: datetime
) -> LayerScan:
    """Eagerly list the folder tree of each layer in ``roots``. Files are not opened until fetched.

    A layer with a missing root, e.g. an unmounted disk, is logged and does not block the other layers.
    """
    for layer, root in roots.items():
        if not StoragePath(spark, root).exists():
            log.warning("the layer %s has no folder at %s", layer, root)
    entries = materialize(
        list_tree(spark, roots, MAX_FOLDER_DEPTH + 1)
        .filter(~col("is_folder"))
        .select(
            concat(lit("/"), "root", "path").alias("file_path"),
            col("root").alias("layer"),
            lit(scanned_at).alias("scanned_at"),
            "mtime",
            "location",
            "error",
        )
    )
    errors = (
        entries.filter(isnotnull("error"))
        .select("file_path", "layer", "scanned_at", "error")
        .distinct()
    )
    return LayerScan(
        entries.filter(isnull("error")).drop("error"), with_file_text, errors
    )


def recorded_scan(layer_files: DataFrame, scanned_at: datetime) -> LayerScan:
    """Load a scan recorded in ``layer_files``. The text is already present, so fetching only rebalances for parsing."""
    return LayerScan(
        layer_files.filter(col("scanned_at") == scanned_at),
        fetch=lambda files: files.hint("rebalance"),
    )
