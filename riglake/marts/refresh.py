"""Incrementally refresh the materialized daily operator rollup, recomputing only the days that have changed.

Alongside the rollup, the store keeps snapshots of its session inputs (clustered by day) and of the staff records,
plus a high-water mark for each source table. A refresh checks only the sessions changed since those marks.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, sequence, upper

from riglake.catalog.tables import SESSIONS
from riglake.feeds.sessions import merge_feeds
from riglake.feeds.staging import OPERATORS, SESSION_FEEDS
from riglake.marts.activity import OPERATOR_DAY_KEYS, operator_days
from riglake.marts.fact import with_operators
from riglake.operators.rows import (
    symmetric_difference,
    null_safe_isin,
    create_local_df,
    union_all,
)
from riglake.scratch import Workspace
from riglake.sinks.store import DELETED_COLUMN, Snapshot, Store, Table

OPERATOR_ACTIVITY = Table(
    "operator_activity",
    "session_date date, operator string, full_name string, site_id string, rig_id string, "
    "hourly_cost decimal(12,4), sessions_count bigint, raw_hours double, accepted_hours_proxy double, "
    "failed_rate double, upload_success_rate double, labor_cost_proxy double",
    key=OPERATOR_DAY_KEYS,
)
_SESSIONS_SNAPSHOT = Table(
    "operator_activity_sessions",
    "session_date date, session_id string, operator string, raw_hours double, failed boolean, "
    "upload_success boolean, upload_status string, copies int",
    key=("session_date", "session_id"),
    clustered=True,
)
_STAFF_SNAPSHOT = Table(
    "operator_activity_staff",
    "operator_id string, username string, full_name string, site_id string, rig_id string, hourly_cost decimal(12,4)",
    key=("operator_id",),
)
_PROGRESS = Table(
    "operator_activity_progress",
    "table_name string, last_batch bigint",
    key=("table_name",),
)


def refresh_operator_days(store: Store, copies_table: Table = SESSIONS) -> int:
    """Incrementally refresh the stored rollup from its source tables, and return the number of days replaced.

    Recomputes the old and new day of each session whose inputs or row count in ``copies_table`` changed, and every
    day with activity by an operator whose staff record changed. Rerunning without new changes is a no-op.
    """
    snapshot = store.snapshot()
    sources = [*(feed.table for feed in SESSION_FEEDS), copies_table]
    processed_sessions = snapshot.read(_SESSIONS_SNAPSHOT)
    staff = snapshot.read(OPERATORS.table).select(*_STAFF_SNAPSHOT.columns)
    watermarks = dict(snapshot.read(_PROGRESS).collect())
    with Workspace(store.spark) as workspace:
        changed_ids_by_source = (
            snapshot.changed_keys(table, watermarks.get(table.name, 0)).select(
                "session_id"
            )
            for table in sources
        )
        changed_ids = workspace.materialize(union_all(changed_ids_by_source).distinct())
        previous_sessions, *inputs = (
            df.join(changed_ids, "session_id", "left_semi")
            for df in (processed_sessions, *map(snapshot.read, sources))
        )
        session_changes = workspace.materialize(
            symmetric_difference(
                previous_sessions, _build_session_inputs(*inputs), DELETED_COLUMN
            )
        )
        staff_changes = symmetric_difference(
            snapshot.read(_STAFF_SNAPSHOT), staff, DELETED_COLUMN
        )

        affected_days = _find_affected_days(snapshot, session_changes, staff_changes)
        if affected_days:
            is_affected_day = null_safe_isin("session_date", affected_days)
            unchanged_sessions = processed_sessions.filter(is_affected_day).join(
                session_changes, "session_id", "left_anti"
            )
            new_rollup = operator_days(
                _build_fact(
                    unchanged_sessions.unionByName(
                        session_changes.filter(~col(DELETED_COLUMN)).drop(
                            DELETED_COLUMN
                        )
                    ),
                    staff,
                )
            )
            stale_rollup = snapshot.read(OPERATOR_ACTIVITY).filter(is_affected_day)
            new_watermarks = [
                (table.name, snapshot.last_batch(table)) for table in sources
            ]
            store.upsert(
                {
                    OPERATOR_ACTIVITY: OPERATOR_ACTIVITY.replacing(
                        stale_rollup, new_rollup
                    ),
                    _SESSIONS_SNAPSHOT: _SESSIONS_SNAPSHOT.netted(session_changes),
                    _STAFF_SNAPSHOT: _STAFF_SNAPSHOT.netted(staff_changes),
                    _PROGRESS: create_local_df(
                        store.spark, new_watermarks, _PROGRESS.schema
                    ).coalesce(1),
                }
            )
    return len(affected_days)


def _build_session_inputs(
    stop_reports: DataFrame, session_stats: DataFrame, copies: DataFrame
) -> DataFrame:
    """Build the per-session rollup inputs. A session with no stored copy still counts as one fact row."""
    copy_counts = copies.groupBy("session_id").agg(
        count("*").cast("int").alias("copies")
    )
    sessions = merge_feeds(stop_reports, session_stats).join(
        copy_counts, "session_id", "left"
    )
    return sessions.fillna({"copies": 1}).select(*_SESSIONS_SNAPSHOT.columns)


def _find_affected_days(
    snapshot: Snapshot, session_changes: DataFrame, staff_changes: DataFrame
) -> set[date | None]:
    """Return the days affected by session or staff changes. Collects at most one row per day to the driver."""
    affected_activity = snapshot.read(OPERATOR_ACTIVITY).join(
        staff_changes, upper("operator") == upper("username"), "left_semi"
    )
    return {
        day
        for (day,) in session_changes.select("session_date")
        .union(affected_activity.select("session_date"))
        .distinct()
        .collect()
    }


def _build_fact(sessions: DataFrame, staff: DataFrame) -> DataFrame:
    return with_operators(
        sessions.withColumn("copy", explode(sequence(lit(1), "copies"))), staff
    )
