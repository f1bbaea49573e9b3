"""Streaming jobs for the session document feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from riglake.feeds.sessions import SESSION_SCHEMA, align_feeds, is_preferred_source
from riglake.feeds.staging import (
    SESSION_FEEDS,
    SESSION_STATS,
    STOP_REPORTS,
    filter_valid_documents,
)
from riglake.functions.numbers import SECONDS_PER_HOUR
from riglake.marts.activity import RIG_DAY_KEYS, aggregate_daily_rig_activity
from riglake.operators.rows import (
    symmetric_difference,
    first_per_key,
    null_safe_isin,
    union_tagged,
)
from riglake.scratch import Workspace
from riglake.sinks.store import DELETED_COLUMN, Store, Table
from riglake.streaming.runner import StreamOptions, start_foreach_batch

FEED_SESSIONS = Table("feed_sessions", SESSION_SCHEMA, key=("session_id",))
# The stored schema adds precedence columns so a late-arriving older document cannot overwrite a newer one.
_RANKED_FEED_SESSIONS = Table(
    FEED_SESSIONS.name,
    f"{SESSION_SCHEMA}, preferred boolean, loaded_at timestamp, mongo_id string",
    FEED_SESSIONS.key,
    precedence=("-preferred", *STOP_REPORTS.table.precedence),
)

LIVE_RIG_ACTIVITY = Table(
    "live_rig_activity",
    "session_date date, station_id string, sessions_count bigint, raw_hours double, "
    "accepted_hours_proxy double, failed_rate double, upload_success_rate double",
    key=RIG_DAY_KEYS,
)
# Tracks the stop report that currently represents each session in the live rollup.
_LIVE_RIG_SESSIONS = Table(
    "live_rig_sessions",
    "session_id string, session_date date, station_id string, duration_s double, failed boolean, "
    "upload_status string, loaded_at timestamp, mongo_id string",
    key=("session_date", "session_id"),
    clustered=True,
)


def follow_session_feeds(
    stop_reports: DataFrame,
    session_stats: DataFrame,
    store: Store,
    options: StreamOptions,
) -> StreamingQuery:
    """Merge the document streams of both session feeds into ``feed_sessions``, one row per session."""

    def upsert_batch(batch_df: DataFrame) -> None:
        cleaned_feeds = (
            filter_valid_documents(
                feed.clean(batch_df.filter(col("feed") == feed.name))
            )
            for feed in SESSION_FEEDS
        )
        sessions = align_feeds(*cleaned_feeds, "loaded_at", "mongo_id").withColumn(
            "preferred", is_preferred_source()
        )
        store.upsert({_RANKED_FEED_SESSIONS: _RANKED_FEED_SESSIONS.winners(sessions)})

    documents = union_tagged(
        {STOP_REPORTS.name: stop_reports, SESSION_STATS.name: session_stats}, "feed"
    )
    return start_foreach_batch(documents, upsert_batch, store, options)


def update_live_rig_activity(store: Store, stop_reports: DataFrame) -> None:
    """Merge a batch of stop reports into the live rollup.

    Only dates that gain or lose a report are read and recomputed. They are fully re-aggregated rather than adjusted
    by deltas, so rounding errors do not accumulate. The aggregates are committed together with the reports.
    """
    snapshot = store.snapshot()
    existing_reports = snapshot.read(_LIVE_RIG_SESSIONS)
    with Workspace(store.spark) as workspace:
        incoming_reports = workspace.materialize(
            filter_valid_documents(STOP_REPORTS.clean(stop_reports)).select(
                *_LIVE_RIG_SESSIONS.columns
            )
        )
        matched_reports = workspace.materialize(
            existing_reports.join(incoming_reports, "session_id", "left_semi")
        )
        latest_reports = first_per_key(
            incoming_reports.unionByName(matched_reports),
            ["session_id"],
            STOP_REPORTS.table.winner_first,
        )
        changes = workspace.materialize(
            symmetric_difference(matched_reports, latest_reports, DELETED_COLUMN)
        )
        is_affected_date = null_safe_isin(
            "session_date",
            {day for (day,) in changes.select("session_date").distinct().collect()},
        )
        unchanged_reports = existing_reports.filter(is_affected_date).join(
            changes, "session_id", "left_anti"
        )
        recomputed_rollup = aggregate_daily_rig_activity(
            unchanged_reports.unionByName(
                changes.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
            ).withColumns(
                {
                    "raw_hours": zeroifnull("duration_s") / SECONDS_PER_HOUR,
                    "upload_success": lit(False),
                }
            )
        )
        rollup_changes = LIVE_RIG_ACTIVITY.replacing(
            snapshot.read(LIVE_RIG_ACTIVITY).filter(is_affected_date), recomputed_rollup
        )
        store.upsert(
            {
                _LIVE_RIG_SESSIONS: _LIVE_RIG_SESSIONS.netted(changes),
                LIVE_RIG_ACTIVITY: rollup_changes,
            }
        )


def follow_rig_activity(
    stop_reports: DataFrame, store: Store, options: StreamOptions
) -> StreamingQuery:
    """Keep ``live_rig_activity`` up to date, counting each session once despite duplicate or corrected reports."""
    return start_foreach_batch(
        stop_reports,
        lambda batch_df: update_live_rig_activity(store, batch_df),
        store,
        options,
    )
