"""Readers for the upload area, which has one folder of sample files and metadata per session."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    timestamp_seconds,
    when,
)

from riglake.functions.names import is_valid_session_folder
from riglake.schemas import METADATA_FILE, SAMPLE_TABLES, sample_file
from riglake.scratch import Workspace
from riglake.sources.folders import (
    UNLISTABLE,
    list_tree,
    with_file_text,
    with_line_ranges,
)
from riglake.sources.sample_csv import (
    extract_lines_from_ranges,
    extract_lines_from_texts,
    parse_samples,
)

# Split sample files into byte ranges so a very large file (e.g. from a recorder left running) is read in parallel.
RANGE_BYTES = 8 * 1024 * 1024


class Uploads:
    """Uploads backed by a ``raw_session_files`` table, with one row per file containing its full text.

    ``candidates`` contains the ``listing`` rows plus any files that may exist where the listing is incomplete.
    """

    def __init__(self, listing: DataFrame):
        self.listing = self.candidates = listing

    def fetch(self, files: DataFrame) -> DataFrame:
        """Return the given listing rows with their ``file_text`` column."""
        return files

    def lines(self, files: DataFrame) -> DataFrame:
        """Return the data lines of the given sample files from the listing."""
        return extract_lines_from_texts(self.fetch(files))

    def sample_files(self, tables: Collection[str] = SAMPLE_TABLES) -> DataFrame:
        """Return the candidate files for the given sample tables, limited to valid session folders."""
        is_requested_file = col("file_name").isin(*map(sample_file, tables))
        return self.candidates.filter(
            is_requested_file & is_valid_session_folder(col("session_dir"))
        )

    def samples(self, table: str) -> DataFrame:
        """Parse all uploaded rows for one sample table."""
        return parse_samples(self.lines(self.sample_files([table])), table)


class UploadFolders(Uploads):
    """Uploads read from the session folders directly under ``root``, listed once at construction time.

    Each folder also gets a listing row with a null file name, so empty folders are included. ``errors`` contains
    the folders that could not be fully listed. The expected files of an unlistable folder are treated as unreadable
    rather than missing. Raises ``OSError`` if the root cannot be listed.
    """

    def __init__(self, spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES):
        path_parts = split("path", "/")
        entries = list_tree(spark, {"uploads": root}, levels=2).select(
            get(path_parts, 1).alias("session_dir"),
            get(path_parts, 2).alias("file_name"),
            when(~col("is_folder"), timestamp_seconds("mtime")).alias("uploaded_at"),
            "is_folder",
            "size",
            "location",
            "error",
        )
        is_unlistable = col("error") == UNLISTABLE
        entries, root_error_count = Workspace(spark).counted(
            entries, is_unlistable & (col("session_dir") == "")
        )
        if root_error_count:
            raise OSError(f"cannot list {root}")
        valid_entries = entries.filter(
            isnull("error") & (col("is_folder") == isnull("file_name"))
        )
        super().__init__(valid_entries.drop("is_folder", "error"))
        self.errors = (
            entries.filter(isnotnull("error")).select("session_dir", "error").distinct()
        )

        expected_file_name = explode(
            lit([METADATA_FILE, *map(sample_file, SAMPLE_TABLES)])
        ).alias("file_name")
        placeholder_files = entries.filter(is_unlistable).select(
            "session_dir", expected_file_name
        )
        self.candidates = self.listing.unionByName(
            placeholder_files, allowMissingColumns=True
        )
        self._range_bytes = range_bytes

    def fetch(self, files: DataFrame) -> DataFrame:
        return with_file_text(files)

    def lines(self, files: DataFrame) -> DataFrame:
        """Read the data lines eagerly and only once, so later changes to the files do not affect the result."""
        return extract_lines_from_ranges(with_line_ranges(files, self._range_bytes))
