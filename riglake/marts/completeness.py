"""Cross-source reconciliation checks for session completeness, consistency and sync latency."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    to_date,
    when,
)

from riglake.catalog.views import deduplicate_by_highest_layer
from riglake.functions.names import is_listable_folder
from riglake.functions.numbers import (
    finite_or_null,
    is_finite,
    minutes_between,
    approx_quantiles,
    seconds_between_nanos,
)
from riglake.operators.rows import join_large, explode_variants, union_tagged
from riglake.schemas import LAYERS, SAMPLE_TABLES

# Maximum allowed difference, in seconds, between a reported duration and the recorded span.
DURATION_TOLERANCE_S = 1.0

_ROW_COUNT_TABLES = dict(
    zip(("tracker_rows", "pince1_rows", "pince2_rows"), SAMPLE_TABLES, strict=True)
)


def compute_source_coverage(
    stop_reports: DataFrame,
    session_stats: DataFrame,
    catalog_copies: DataFrame,
    upload_listing: DataFrame,
    samples: Mapping[str, DataFrame],
) -> DataFrame:
    """Report which sources contain each session found in any source, using one aggregation instead of six joins."""
    folders = upload_listing.filter(
        is_listable_folder(col("session_dir"))
    ).withColumnRenamed("session_dir", "session_id")
    flag_sources = {
        "in_kafka": stop_reports,
        "in_stats": session_stats,
        "has_raw_folder": folders,
    }
    count_sources = {
        "layers": catalog_copies,
        **{name: samples[table] for name, table in _ROW_COUNT_TABLES.items()},
    }
    tagged_sessions = union_tagged(
        {
            name: df.select("session_id")
            for name, df in (flag_sources | count_sources).items()
        },
        "seen",
    )
    return tagged_sessions.groupBy("session_id").agg(
        *(bool_or(col("seen") == name).alias(name) for name in flag_sources),
        *(count_if(col("seen") == name).alias(name) for name in count_sources),
    )


def check_durations(
    tracker: DataFrame, catalog_sessions: DataFrame, feed_sessions: DataFrame
) -> DataFrame:
    """Compare each recording's sampled span with the durations that its metadata and the feeds report."""
    sampled_durations = tracker.groupBy("session_id").agg(
        seconds_between_nanos(F.min("timestamp_ns"), F.max("timestamp_ns")).alias(
            "sampled_s"
        )
    )
    copies_with_duration = catalog_sessions.filter(
        col("layer").isin(*LAYERS) & is_finite("duration_seconds")
    )
    metadata_durations = deduplicate_by_highest_layer(copies_with_duration).select(
        "session_id", col("duration_seconds").alias("metadata_s")
    )
    feed_durations = feed_sessions.select(
        "session_id", finite_or_null("duration_s").alias("feed_s")
    )

    max_diff = greatest(
        *(F.abs(col(column) - col("sampled_s")) for column in ("metadata_s", "feed_s"))
    )
    verdict = (
        when(max_diff.isNull(), "unknown")
        .when(max_diff > DURATION_TOLERANCE_S, "mismatch")
        .otherwise("ok")
    )
    with_metadata = join_large(
        sampled_durations, metadata_durations, ["session_id"], "left"
    )
    return join_large(with_metadata, feed_durations, ["session_id"], "left").withColumn(
        "verdict", verdict
    )


def find_metadata_conflicts(
    catalog_sessions: DataFrame, feed_sessions: DataFrame
) -> DataFrame:
    """Find mismatches between a session's highest-layer metadata and the feed values used in the fact.

    Returns one row per session and field where both values are non-null and differ, with both cast to strings.
    """
    fields = ("scenario", "failed", "session_date")

    def pack_as_strings(
        df: DataFrame, struct_name: str, *extra_columns: str
    ) -> DataFrame:
        values = struct(*(col(name).cast("string").alias(name) for name in fields))
        return df.select("session_id", *extra_columns, values.alias(struct_name))

    metadata = deduplicate_by_highest_layer(catalog_sessions).withColumn(
        "session_date", to_date("start_time")
    )
    comparisons = (
        {
            "field": lit(name),
            "feed_value": col("feed")[name],
            "metadata_value": col("metadata")[name],
        }
        for name in fields
    )
    return (
        join_large(
            pack_as_strings(feed_sessions, "feed"),
            pack_as_strings(metadata, "metadata", "layer"),
            ["session_id"],
        )
        .select("session_id", "layer", explode_variants(comparisons))
        .filter(col("feed_value") != col("metadata_value"))
    )


def estimate_sync_latency_quantiles(catalog_sessions: DataFrame) -> DataFrame:
    """Estimate per-layer percentiles of the latency from capture end to sync, in minutes."""
    quantiles = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}
    return (
        catalog_sessions.select(
            "layer", minutes_between("end_time", "synced_at").alias("latency")
        )
        .dropna(subset="latency")
        .groupBy("layer")
        .agg(
            count("*").alias("sessions"),
            *approx_quantiles("latency", quantiles),
            F.max("latency").alias("max_min"),
        )
    )
