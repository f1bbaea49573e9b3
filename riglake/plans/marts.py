"""BI views and reports that combine feed, operator and catalog data. The views are also registered as SQL temp views."""

from pyspark.sql import DataFrame, SparkSession

from riglake.console import register_temp_view
from riglake.feeds.staging import OPERATORS, SESSION_STATS, STOP_REPORTS
from riglake.marts import activity, completeness, history, rigs, workforce
from riglake.marts.fact import build_best_layer_fact
from riglake.plans.inputs import InputData, Inputs


def dim_operators(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the operator dimension, excluding credentials and raw documents."""
    return register_temp_view("dim_operators", Inputs(spark, data).operators)


def fact_capture_sessions(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the session fact table: feed sessions with their operator, stored copies and per-copy sync latency."""
    return register_temp_view("fact_capture_sessions", Inputs(spark, data).marts.fact)


def fact_best_layer(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the session fact table deduplicated to one row per session, from its highest layer."""
    marts = Inputs(spark, data).marts
    return build_best_layer_fact(
        marts.feed_sessions, marts.operators, marts.sessions_full
    )


def operator_activity_daily(spark: SparkSession, data: InputData) -> DataFrame:
    """Aggregate sessions, hours, failure and upload rates and labour cost per operator and day."""
    return register_temp_view(
        "operator_activity_daily",
        activity.operator_days(Inputs(spark, data).marts.narrow_fact),
    )


def rig_activity_daily(spark: SparkSession, data: InputData) -> DataFrame:
    """Aggregate sessions, hours, and failure and upload rates per rig and day."""
    return register_temp_view(
        "rig_activity_daily",
        activity.aggregate_daily_rig_activity(Inputs(spark, data).marts.narrow_fact),
    )


def rollup_overcount(spark: SparkSession, data: InputData) -> DataFrame:
    """Measure how much join fan-out inflates sessions and hours in the daily rollups."""
    return activity.compute_fanout_overcount(Inputs(spark, data).marts.narrow_fact)


def operator_match_audit(spark: SparkSession, data: InputData) -> DataFrame:
    """Report whether each operator name in the feeds matches zero, one or multiple operator records."""
    inputs = Inputs(spark, data)
    return workforce.audit_operator_names(inputs.feed_sessions, inputs.operators)


def site_shift_cost(spark: SparkSession, data: InputData) -> DataFrame:
    """Aggregate monthly hours and labour cost by site and shift, with subtotals per currency."""
    inputs = Inputs(spark, data)
    return workforce.aggregate_cost_by_site_and_shift(
        inputs.feed_sessions, inputs.operators
    )


def operator_monthly_ranking(spark: SparkSession, data: InputData) -> DataFrame:
    """Rank operators by accepted sessions within each site and month."""
    inputs = Inputs(spark, data)
    return workforce.rank_operators_by_month(inputs.feed_sessions, inputs.operators)


def operator_history(spark: SparkSession, data: InputData) -> DataFrame:
    """Return every version of each operator record with its validity interval (SCD Type 2)."""
    return history.build_operator_versions(
        Inputs(spark, data).table(OPERATORS.input_table)
    )


def labor_cost_restated(spark: SparkSession, data: InputData) -> DataFrame:
    """Compare monthly labour cost per operator at historical and current rates."""
    return history.restate_costs(
        Inputs(spark, data).feed_sessions, operator_history(spark, data)
    )


def operator_double_bookings(spark: SparkSession, data: InputData) -> DataFrame:
    """Find intervals in which an operator is booked on overlapping captures."""
    return workforce.find_double_bookings(Inputs(spark, data).staged(STOP_REPORTS))


def rig_failure_trend(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute the trailing seven-day failure rate of each rig."""
    return rigs.compute_failure_trend(Inputs(spark, data).feed_sessions)


def rig_work_blocks(spark: SparkSession, data: InputData) -> DataFrame:
    """Merge each rig's captures into work blocks and compute their actual recording time."""
    return rigs.compute_work_blocks(Inputs(spark, data).staged(STOP_REPORTS))


def session_coverage(spark: SparkSession, data: InputData) -> DataFrame:
    """Report which feeds, layers, upload folders and sample tables contain each known session."""
    inputs = Inputs(spark, data)
    return completeness.compute_source_coverage(
        inputs.staged(STOP_REPORTS),
        inputs.staged(SESSION_STATS),
        inputs.catalog.copies,
        inputs.uploads.listing,
        inputs.samples,
    )


def duration_crosscheck(spark: SparkSession, data: InputData) -> DataFrame:
    """Compare each recording's time span with its reported durations to detect truncated recordings."""
    inputs = Inputs(spark, data)
    return completeness.check_durations(
        inputs.tracker, inputs.catalog.sessions, inputs.feed_sessions
    )


def metadata_feed_conflicts(spark: SparkSession, data: InputData) -> DataFrame:
    """Find sessions whose metadata and feeds disagree on the scenario, outcome or date."""
    inputs = Inputs(spark, data)
    return completeness.find_metadata_conflicts(
        inputs.catalog.sessions, inputs.feed_sessions
    )


def approx_sync_latency(spark: SparkSession, data: InputData) -> DataFrame:
    """Estimate percentiles of the latency from capture end to sync, per layer."""
    return completeness.estimate_sync_latency_quantiles(
        Inputs(spark, data).catalog.sessions
    )
