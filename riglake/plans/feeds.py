"""Queries over the three document feeds."""

from pyspark.sql import DataFrame, SparkSession

from riglake.feeds import quality
from riglake.feeds.sessions import align_feeds
from riglake.feeds.staging import (
    OPERATORS,
    SESSION_FEEDS,
    SESSION_STATS,
    STOP_REPORTS,
    Feed,
)
from riglake.feeds.sync import LOADS, load_feeds
from riglake.plans.inputs import InputData, Inputs


def _rebuild_table(inputs: Inputs, feed: Feed) -> DataFrame:
    store = inputs.empty_store()
    load_feeds(store, inputs.extracts((feed,)))
    return store.read(feed.table)


def stage_kafka_sessions(spark: SparkSession, data: InputData) -> DataFrame:
    """Stage the stop reports from all extracts in a typed table with the latest row per session."""
    return _rebuild_table(Inputs(spark, data), STOP_REPORTS)


def stage_session_stats(spark: SparkSession, data: InputData) -> DataFrame:
    """Stage the session statistics from all extracts in a typed table with the latest row per session."""
    return _rebuild_table(Inputs(spark, data), SESSION_STATS)


def stage_operators(spark: SparkSession, data: InputData) -> DataFrame:
    """Stage the staff records from all extracts in a typed table, with exact costs and no credentials."""
    return _rebuild_table(Inputs(spark, data), OPERATORS)


def sync_feeds(spark: SparkSession, data: InputData) -> DataFrame:
    """Load the extracts incrementally into a new store, and return metrics per load and table."""
    inputs = Inputs(spark, data)
    store = inputs.empty_store()
    for extracted_at in inputs.cycle_times(scans=False):
        load_feeds(store, inputs.extracts(at=extracted_at), extracted_at)
    return store.read(LOADS)


def session_feed_union(spark: SparkSession, data: InputData) -> DataFrame:
    """Union both session feeds under a common schema. A session present in both appears twice."""
    return align_feeds(*map(Inputs(spark, data).staged, SESSION_FEEDS))


def session_feed_dedup(spark: SparkSession, data: InputData) -> DataFrame:
    """Deduplicate the feeds to one row per session, preferring session statistics over the stop report."""
    return Inputs(spark, data).feed_sessions


def feed_reconciliation(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the fields that differ between the two session feeds for the same session."""
    return quality.reconcile(*map(Inputs(spark, data).staged, SESSION_FEEDS))


def feed_field_quality(spark: SparkSession, data: InputData) -> DataFrame:
    """Count the values in each extract that are missing or fail type conversion."""
    return quality.profile_field_quality(Inputs(spark, data).extracts(SESSION_FEEDS))


def feed_churn(spark: SparkSession, data: InputData) -> DataFrame:
    """Count added, changed, unchanged and removed documents between consecutive extracts of each feed."""
    return quality.compute_document_churn(Inputs(spark, data).extracts())


def approx_feed_distincts(spark: SparkSession, data: InputData) -> DataFrame:
    """Estimate distinct session and operator counts per month, directly from all extracts."""
    return quality.estimate_monthly_volume(Inputs(spark, data).extracts(SESSION_FEEDS))
