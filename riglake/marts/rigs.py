"""Reports on the capture rigs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_date

from riglake.operators.sequences import merge_intervals

# Maximum gap between captures in the same work block.
MAX_BREAK_MS = 300_000
# Stop times and durations above this many seconds are treated as clock errors.
MAX_PLAUSIBLE_S = 1e10

_CHUNK_MS = 3_600_000


def compute_failure_trend(sessions: DataFrame) -> DataFrame:
    """Compute each rig's failures per day and over a rolling window of seven calendar days.

    The window runs over daily totals, so a rig's partition has at most one row per calendar day.
    """
    daily_totals = (
        sessions.dropna(subset=["station_id", "session_date"])
        .groupBy("station_id", "session_date")
        .agg(count("*").alias("sessions"), count_if("failed").alias("failures"))
    )
    window_7d = (
        Window.partitionBy("station_id")
        .orderBy(unix_date("session_date"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.withColumns(
        {
            "sessions_7d": F.sum("sessions").over(window_7d),
            "failures_7d": F.sum("failures").over(window_7d),
        }
    ).withColumn("failed_rate_7d", col("failures_7d") / col("sessions_7d"))


def merge_capture_blocks(
    stop_reports: DataFrame, key: str, max_break_ms: int
) -> DataFrame:
    """Merge capture intervals per ``key`` into blocks with ``start_ms``, ``end_ms`` and a ``sessions`` count.

    ``booked_ms`` is the sum of the capture durations, while ``busy_ms`` counts overlapping time only once.
    """

    def to_millis(seconds_column: str) -> Column:
        return F.round(col(seconds_column) * 1000).cast("bigint")

    captures = stop_reports.filter(
        col(key).isNotNull()
        & col("ts_stop").between(0, MAX_PLAUSIBLE_S)
        & col("duration_s").between(0, MAX_PLAUSIBLE_S)
    ).select(
        key,
        (to_millis("ts_stop") - to_millis("duration_s")).alias("start_ms"),
        to_millis("ts_stop").alias("end_ms"),
    )
    blocks = merge_intervals(
        captures, [key], "start_ms", "end_ms", max_gap=max_break_ms, width=_CHUNK_MS
    )
    return blocks.withColumnsRenamed(
        {"intervals": "sessions", "covered": "busy_ms", "summed": "booked_ms"}
    )


def compute_work_blocks(
    stop_reports: DataFrame, max_break_ms: int = MAX_BREAK_MS
) -> DataFrame:
    """Compute each rig's work blocks and their recording time, counting overlaps only once."""
    return merge_capture_blocks(stop_reports, "station_id", max_break_ms).drop(
        "booked_ms"
    )
