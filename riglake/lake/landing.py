"""Ingest uploaded sample files into the data lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    least,
    lit,
    substring_index,
    when,
    zeroifnull,
)

from riglake.functions.names import is_valid_session_folder
from riglake.lake.base import Lake
from riglake.operators.rows import explode_variants, union_tagged
from riglake.schemas import SAMPLE_TABLES, sample_file
from riglake.scratch import Workspace, materialize, scratch_scope
from riglake.sources.sample_csv import FILE_KEY, parse_samples
from riglake.sources.uploads import Uploads


class NoSessionsError(RuntimeError):
    """Raised when the upload area has no session folders, which usually means the path is wrong."""


def require_sessions(uploads: Uploads) -> None:
    """Raise :class:`NoSessionsError` if the upload area has no valid session folder."""
    if uploads.listing.filter(is_valid_session_folder(col("session_dir"))).isEmpty():
        raise NoSessionsError(
            "no folder named session_YYYYMMDD_HHMMSS was found in the upload area"
        )


def _ingest_lines(lake: Lake, lines_df: DataFrame) -> None:
    """Parse the data lines of complete files and write each session's samples to the lake."""
    lake.put_sessions(
        {table: parse_samples(lines_df, table) for table in SAMPLE_TABLES}
    )


def land_new_sessions(lake: Lake, uploads: Uploads) -> DataFrame:
    """Incrementally ingest files whose session is not yet in the target table. No other files are opened.

    Returns one row per session folder and table with its ``status`` (absent, present, failed or landed) and
    the session's ``row_count`` and ``last_ns`` in that table after ingestion.
    """
    stored_df = union_tagged(
        {sample_file(table): lake.sessions(table) for table in SAMPLE_TABLES},
        "file_name",
    )
    stored_df = stored_df.withColumnRenamed("session_id", "session_dir").withColumn(
        "present", lit(True)
    )
    files_df = materialize(uploads.sample_files().join(stored_df, FILE_KEY, "left"))
    report_workspace = Workspace(lake.spark)
    with scratch_scope(lake.spark):
        lines_df = uploads.lines(files_df.filter("present IS NULL"))
        _ingest_lines(lake, lines_df)
        unreadable_df = report_workspace.materialize(_find_unreadable_files(lines_df))
    # A previous run may have been interrupted between writing a session and registering it.
    for table in SAMPLE_TABLES:
        present_df = files_df.filter(
            col("present") & (col("file_name") == sample_file(table))
        )
        lake.register(table, present_df.select(col("session_dir").alias("session_id")))

    status = (
        when(col("present"), "present")
        .when(col("unreadable"), "failed")
        .otherwise("landed")
    )
    status_df = files_df.join(unreadable_df, FILE_KEY, "left").select(
        *FILE_KEY, status.alias("status")
    )
    return (
        _list_expected_files(uploads)
        .join(status_df, FILE_KEY, "left")
        .withColumnRenamed("session_dir", "session_id")
        .join(lake.inventory(), ["session_id", "table_name"], "left")
        .fillna({"status": "absent", "row_count": 0})
        .select("session_id", "table_name", "status", "row_count", "last_ns")
    )


def _list_expected_files(uploads: Uploads) -> DataFrame:
    sessions_df = (
        uploads.listing.select("session_dir")
        .filter(is_valid_session_folder(col("session_dir")))
        .distinct()
    )
    tables = (
        {"table_name": lit(table), "file_name": lit(sample_file(table))}
        for table in SAMPLE_TABLES
    )
    return sessions_df.select("session_dir", explode_variants(tables))


def reland_sessions(lake: Lake, uploads: Uploads) -> DataFrame:
    """Overwrite the samples of every session that has uploaded rows, skipping empty and unreadable files.

    Returns one row per table and stored session with its ``action`` (replaced, added or kept), its row
    counts before and after, and its resulting ``last_ns``. The lake must be partitioned by day.
    """
    join_keys = ["table_name", "session_id"]
    before_df = lake.inventory().select(
        *join_keys, col("row_count").alias("rows_before")
    )
    report_workspace = Workspace(lake.spark)
    with scratch_scope(lake.spark):
        lines_df = uploads.lines(uploads.sample_files()).filter("line IS NOT NULL")
        _ingest_lines(lake, lines_df)
        table_name = substring_index("file_name", ".", 1)
        uploaded_df = report_workspace.materialize(
            lines_df.select(table_name, "session_dir").toDF(*join_keys).distinct()
        )

    action = (
        when(isnull("uploaded"), "kept")
        .when(isnull("rows_before"), "added")
        .otherwise("replaced")
    )
    return (
        lake.inventory()
        .join(before_df, join_keys, "left")
        .join(uploaded_df.withColumn("uploaded", lit(True)), join_keys, "left")
        .select(
            *join_keys,
            action.alias("action"),
            zeroifnull("rows_before").alias("rows_before"),
            col("row_count").alias("rows_after"),
            "last_ns",
        )
    )


def verify_landing(lake: Lake, uploads: Uploads) -> DataFrame:
    """Reconcile each uploaded sample file against its session's stored rows without modifying either.

    Returns one row per file with a ``verdict`` of unreadable, identical or different. Rows are compared as multisets:
    extra occurrences count towards ``upload_only`` or ``lake_only``, and the rest towards ``matched_rows``.
    Grouping by all columns distributes a very long session across all tasks, which avoids skew.
    """
    files_df = materialize(uploads.sample_files().select(*FILE_KEY))
    lines_df = uploads.lines(uploads.sample_files())
    matched_count = least("uploaded", "stored")

    def compare_table(table: str) -> DataFrame:
        sessions_df = files_df.filter(col("file_name") == sample_file(table)).select(
            col("session_dir").alias("session_id")
        )
        sides = {
            "uploaded": parse_samples(lines_df, table),
            "stored": lake.read(table).join(sessions_df, "session_id", "semi"),
        }
        return (
            union_tagged(sides, "side")
            .groupBy(*sides["stored"].columns)
            .agg(*(count_if(col("side") == side).alias(side) for side in sides))
            .groupBy(col("session_id").alias("session_dir"))
            .agg(
                F.sum(matched_count).alias("matched_rows"),
                F.sum(col("uploaded") - matched_count).alias("upload_only"),
                F.sum(col("stored") - matched_count).alias("lake_only"),
            )
        )

    is_identical = col("upload_only") + col("lake_only") == 0
    verdict = (
        when(col("unreadable"), "unreadable")
        .when(is_identical, "identical")
        .otherwise("different")
    )
    counts_df = union_tagged(
        {sample_file(table): compare_table(table) for table in SAMPLE_TABLES},
        "file_name",
    )
    return (
        files_df.join(counts_df, FILE_KEY, "left")
        .join(_find_unreadable_files(lines_df), FILE_KEY, "left")
        .fillna(0)
        .select(
            col("session_dir").alias("session_id"),
            substring_index("file_name", ".", 1).alias("table_name"),
            "matched_rows",
            "upload_only",
            "lake_only",
            verdict.alias("verdict"),
        )
    )


def _find_unreadable_files(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("line IS NULL").select(
        *FILE_KEY, lit(True).alias("unreadable")
    )
