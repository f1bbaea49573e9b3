"""Session lists and per-session summaries. Partial aggregation before the shuffle keeps long sessions cheap."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, substring

from riglake.functions.numbers import seconds_between
from riglake.functions.text import parse_timestamp
from riglake.operators.numbering import with_row_number
from riglake.operators.rows import create_local_df, union_all
from riglake.schemas import AXES, TRACKER_NUMBERS, pose_column


def _rank_newest_first(sessions: DataFrame, rank_col: str) -> DataFrame:
    """Rank sessions (one row each) newest first. IDs start with the capture time, so they sort chronologically."""
    return with_row_number(sessions, [desc("session_id")], rank_col)


def _rounded_mean(column: str, decimals: int) -> Column:
    return F.round(avg(column), decimals)


def build_session_list(sessions: DataFrame) -> DataFrame:
    """List sessions ranked newest first. Only ``session_id`` is read; the frame count and times are placeholders."""
    distinct_sessions = (
        sessions.select("session_id").filter(col("session_id") != "").distinct()
    )
    null_time = lit(None).cast("string")
    return _rank_newest_first(distinct_sessions, "list_position").withColumns(
        {
            "frame_count": lit(0).cast("bigint"),
            "start_time": null_time,
            "end_time": null_time,
        }
    )


def count_frames(tracker: DataFrame) -> DataFrame:
    """Count tracker rows per session, ranked newest first."""
    return _rank_newest_first(
        tracker.groupBy("session_id").agg(count("*").alias("frames")), "list_position"
    )


def _compute_tracker_stats(tracker: DataFrame) -> DataFrame:
    return tracker.groupBy("session_id").agg(
        count("*").alias("frame_count"),
        F.min("timestamp_text").alias("start_ts"),
        F.max("timestamp_text").alias("end_ts"),
        F.min("frame_number").alias("first_frame"),
        F.max("frame_number").alias("last_frame"),
        *(
            _rounded_mean(pose_column(number, axis), 6).alias(f"avg_t{number}_{axis}")
            for number in TRACKER_NUMBERS
            for axis in AXES
        ),
    )


def summarise_tracker(tracker: DataFrame) -> DataFrame:
    """Summarise frames, time range, duration and mean tracker positions per session."""
    start, end = (
        parse_timestamp(col(name), needs_clock=True) for name in ("start_ts", "end_ts")
    )
    return _compute_tracker_stats(tracker).withColumns(
        {
            "duration_s": F.round(seconds_between(start, end), 1),
            "start_clock": substring("start_ts", 12, 8),
            "end_clock": substring("end_ts", 12, 8),
        }
    )


def summarise_grippers(grippers: Iterable[DataFrame]) -> DataFrame:
    """Summarise sample count, opening and angle per session and device across the given gripper tables."""
    return (
        union_all(grippers)
        .groupBy("session_id", "pince_id")
        .agg(
            count("*").alias("nb_mesures"),
            _rounded_mean("ouverture_mm", 2).alias("avg_ouverture_mm"),
            F.round(F.max("ouverture_mm"), 2).alias("max_ouverture_mm"),
            _rounded_mean("angle_deg", 2).alias("avg_angle_deg"),
        )
    )


def get_session_details(
    tracker: DataFrame, grippers: Iterable[DataFrame], session_ids: Sequence[str]
) -> DataFrame:
    """Return tracker and gripper summaries for the requested sessions, including those without samples."""
    is_requested = col("session_id").isin(*session_ids)
    requested_df = create_local_df(
        tracker.sparkSession, [(sid,) for sid in set(session_ids)], "session_id string"
    )
    return (
        requested_df.join(
            _compute_tracker_stats(tracker.filter(is_requested)), "session_id", "left"
        )
        .join(
            summarise_grippers(df.filter(is_requested) for df in grippers),
            "session_id",
            "left",
        )
        .fillna({"frame_count": 0})
    )


def compute_mean_position(
    tracker: DataFrame, session_id: str, tracker_number: int = 1
) -> DataFrame:
    """Return a single row with a tracker's mean position and the frame count for one session."""
    return tracker.filter(col("session_id") == session_id).agg(
        *(
            _rounded_mean(pose_column(tracker_number, axis), 4).alias(f"avg_{axis}")
            for axis in AXES
        ),
        count("*").alias("frames"),
    )


def summarise_opening_by_session(gripper: DataFrame) -> DataFrame:
    """Compute the mean and maximum opening per session and device, with sessions ranked newest first."""
    opening_stats = gripper.groupBy("session_id", "pince_id").agg(
        _rounded_mean("ouverture_mm", 2).alias("avg_ouverture"),
        F.round(F.max("ouverture_mm"), 2).alias("max_ouverture"),
    )
    return opening_stats.join(
        _rank_newest_first(gripper.select("session_id").distinct(), "session_position"),
        "session_id",
    )
