"""Merge the two session feeds into a common schema, with one row per session."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from riglake.feeds.staging import (
    SESSION_FEEDS,
    SESSION_STATS,
    STOP_REPORTS,
    Feed,
    filter_valid_documents,
)
from riglake.functions.numbers import SECONDS_PER_HOUR
from riglake.functions.text import format_year_month
from riglake.operators.rows import first_per_key, union_all

SESSION_SCHEMA = (
    "session_id string, station_id string, operator string, scenario string, session_date date, hour int, "
    "shift string, duration_s double, raw_hours double, failed boolean, upload_success boolean, "
    "upload_status string, size_gb double, month string, ingested_at timestamp, source string"
)

# Inclusive hour ranges of the two day shifts. Any other hour, including null, maps to the night shift.
DAY_SHIFTS = {"shift_1": (6, 13), "shift_2": (14, 21)}
NIGHT_SHIFT = "shift_3"


def get_shift(hour: Column) -> Column:
    day_shifts = (
        when(hour.between(*hour_range), shift)
        for shift, hour_range in DAY_SHIFTS.items()
    )
    return coalesce(*day_shifts, lit(NIGHT_SHIFT))


def is_preferred_source() -> Column:
    """Check whether a row is from the statistics feed, which takes precedence as it is written after the upload."""
    return col("source") == SESSION_STATS.name


def align_feeds(
    stop_reports_df: DataFrame, session_stats_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union both staging tables into the common session schema, plus any shared ``extra_cols``."""
    return _select_session_columns(
        _union_feeds({STOP_REPORTS: stop_reports_df, SESSION_STATS: session_stats_df}),
        *extra_cols
    )


def merge_feeds(stop_reports_df: DataFrame, session_stats_df: DataFrame) -> DataFrame:
    """Deduplicate sessions across both feeds, keeping the entire row from the highest-priority feed."""
    return first_per_key(
        align_feeds(stop_reports_df, session_stats_df),
        ["session_id"],
        [is_preferred_source().desc()],
    )


def merge_extracts(extracts: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute the same result as :func:`merge_feeds` directly from any number of extracts of both feeds.

    A single ranking by feed, time and id selects each session's document, so there is one shuffle, and only the
    selected documents are converted.
    """
    valid_df = _union_feeds(
        {
            feed: filter_valid_documents(feed.parse(extracts[feed])).drop("doc")
            for feed in SESSION_FEEDS
        }
    )
    deduped_df = first_per_key(
        valid_df,
        ["session_id"],
        [is_preferred_source().desc(), *STOP_REPORTS.table.winner_first],
    )
    return _select_session_columns(
        deduped_df.withColumns(STOP_REPORTS.typed_columns | SESSION_STATS.typed_columns)
    )


def _union_feeds(dfs_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    return union_all(
        (df.withColumn("source", lit(feed.name)) for feed, df in dfs_by_feed.items()),
        pad=True,
    )


def _select_session_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the session columns. Month and upload status are read from stop reports but derived for statistics."""
    is_stats_row = is_preferred_source()
    is_uploaded = col("upload_success")
    status = when(is_uploaded, "success").when(~is_uploaded, "failed")
    derived_cols = {
        "operator": col("operator_code"),
        "month": when(is_stats_row, format_year_month("session_date")).otherwise(
            col("month")
        ),
        "upload_status": when(is_stats_row, status).otherwise(col("upload_status")),
        "shift": get_shift(col("hour")),
        "raw_hours": col("duration_s") / SECONDS_PER_HOUR,
    }
    return df.withColumns(derived_cols).select(
        *StructType.fromDDL(SESSION_SCHEMA).names, *extra_cols
    )
