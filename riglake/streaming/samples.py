"""Streaming jobs for uploaded files and live samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from riglake.functions.numbers import is_finite
from riglake.lake.by_day import DailyLake
from riglake.schemas import AXES, SAMPLE_TABLES, pose_column, position_columns
from riglake.sinks.store import Store, Table
from riglake.sources.uploads import Uploads
from riglake.streaming.runner import StreamOptions, start_foreach_batch

SESSION_PROGRESS = Table(
    "session_progress",
    "session_id string, frame_count bigint, last_frame int, first_ns bigint, last_ns bigint, "
    "last_x double, last_y double, last_z double",
    key=("session_id",),
)


def follow_uploads(
    files: DataFrame, lake: DailyLake, options: StreamOptions
) -> StreamingQuery:
    """Ingest each sample file from a ``raw_session_files`` stream into the lake exactly once.

    Each file contains all of a session's rows for one table, so a replayed batch overwrites its
    sessions with identical rows instead of appending duplicates.
    """

    def write_batch(batch_df: DataFrame) -> None:
        lake.put_sessions(
            {table: Uploads(batch_df).samples(table) for table in SAMPLE_TABLES}
        )

    return start_foreach_batch(files, write_batch, lake, options)


def aggregate_session_progress(tracker: DataFrame) -> DataFrame:
    """Compute each session's frame count, time range and last known tracker 1 position, in batch or streaming mode."""
    has_valid_position = col("timestamp_ns").isNotNull() & is_finite(
        *position_columns(1)
    )
    latest_position = F.max(
        when(has_valid_position, struct("timestamp_ns", *position_columns(1)))
    )
    return tracker.groupBy("session_id").agg(
        count("*").alias("frame_count"),
        F.max("frame_number").alias("last_frame"),
        F.min("timestamp_ns").alias("first_ns"),
        F.max("timestamp_ns").alias("last_ns"),
        *(latest_position[pose_column(1, axis)].alias(f"last_{axis}") for axis in AXES),
    )


def follow_recordings(
    tracker: DataFrame, store: Store, options: StreamOptions
) -> StreamingQuery:
    """Keep ``session_progress`` up to date from a stream of tracker samples.

    Spark's state store holds the running totals, one small row per session. Each batch upserts the latest
    totals for the sessions it updated, so replaying a batch cannot double-count samples.
    """
    return start_foreach_batch(
        aggregate_session_progress(tracker),
        lambda totals: store.upsert({SESSION_PROGRESS: totals}),
        store,
        options,
        "update",
    )
