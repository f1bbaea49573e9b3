"""Data quality checks for the feeds: conversion failures, cross-feed mismatches and volume."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    struct,
    unix_micros,
    upper,
    when,
    xxhash64,
)

from riglake.feeds.staging import Feed, filter_valid_documents
from riglake.functions import json
from riglake.functions.numbers import SKETCH_LOG_SIZE, sum_or_zero
from riglake.functions.text import format_year_month
from riglake.operators.rows import join_large, explode_variants, union_all, union_tagged

SHARED_FIELDS = (
    "station_id",
    "operator_code",
    "scenario",
    "duration_s",
    "size_gb",
    "failed",
    "session_date",
    "hour",
)


def reconcile(stop_reports_df: DataFrame, session_stats_df: DataFrame) -> DataFrame:
    """Compare sessions present in both staging tables, returning one row per session and mismatched shared field."""

    def select_shared_fields(staging_df: DataFrame, alias: str) -> DataFrame:
        normalized_df = staging_df.withColumn("operator_code", upper("operator_code"))
        return normalized_df.select("session_id", struct(*SHARED_FIELDS).alias(alias))

    def classify_mismatch(field: str) -> dict[str, Column]:
        kafka_value = col("kafka")[field]
        stats_value = col("stats")[field]
        kind = (
            when(stats_value.isNull(), "only_kafka")
            .when(kafka_value.isNull(), "only_stats")
            .otherwise("conflict")
        )
        return {
            "field": lit(field),
            "kind": when(~kafka_value.eqNullSafe(stats_value), kind),
        }

    return (
        join_large(
            select_shared_fields(stop_reports_df, "kafka"),
            select_shared_fields(session_stats_df, "stats"),
            ["session_id"],
        )
        .select("session_id", explode_variants(map(classify_mismatch, SHARED_FIELDS)))
        .filter(col("kind").isNotNull())
    )


def profile_field_quality(extracts: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count missing, invalid and usable values per feed, extract and non-string field."""
    return union_tagged(
        {
            feed.name: _profile_feed_fields(feed, docs_df)
            for feed, docs_df in extracts.items()
        },
        "source",
    )


def _profile_feed_fields(feed: Feed, docs_df: DataFrame) -> DataFrame:
    fields = [field for field in feed.fields if field.data_type != "string"]
    counts_df = (
        filter_valid_documents(feed.parse(docs_df))
        .groupBy(col("loaded_at").alias("extracted_at"))
        .agg(
            count("*").alias("docs"),
            *(
                count_if(json.is_missing(field.raw())).alias(f"missing_{field.column}")
                for field in fields
            ),
            *(count(field.typed()).alias(f"usable_{field.column}") for field in fields),
        )
    )

    def build_metrics(path: str, missing: Column, usable: Column) -> dict[str, Column]:
        total = col("docs")
        invalid = total - missing - usable
        return {
            "field": lit(path),
            "docs": total,
            "missing": missing,
            "unfit": invalid,
            "usable": usable,
        }

    metrics = (
        build_metrics(
            field.path, col(f"missing_{field.column}"), col(f"usable_{field.column}")
        )
        for field in fields
    )
    return counts_df.select("extracted_at", explode_variants(metrics))


def compute_document_churn(extracts: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count added, changed, unchanged and removed documents per feed and extract, relative to the previous extract.

    Staging retains rows for removed documents indefinitely, so a spike in removals is worth investigating. A document
    that reappears after a gap counts as added. Document bodies are hashed before the shuffle.
    """
    hashed_by_feed = {
        feed.name: docs_df.select(
            "doc_id", "extracted_at", xxhash64("doc").alias("hash")
        )
        for feed, docs_df in extracts.items()
    }
    doc_window = Window.partitionBy("source", "doc_id").orderBy("extracted_at")
    transitions_df = (
        union_tagged(hashed_by_feed, "source")
        .withColumn("seen_before_at", lag("extracted_at").over(doc_window))
        .withColumn("is_same", lag("hash").over(doc_window) == col("hash"))
        .groupBy("source", "extracted_at", "seen_before_at", "is_same")
        .count()
    )
    extract_window = Window.partitionBy("source").orderBy(unix_micros("extracted_at"))
    previous_extracted_at = F.max("extracted_at").over(
        extract_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    in_previous_extract = col("stayed")
    is_unchanged = col("is_same")
    doc_count = col("count")
    return (
        transitions_df.withColumn(
            "stayed", (col("seen_before_at") == previous_extracted_at).eqNullSafe(True)
        )
        .groupBy("source", "extracted_at")
        .agg(
            F.sum(doc_count).alias("docs"),
            sum_or_zero(when(~in_previous_extract, doc_count)).alias("appeared"),
            sum_or_zero(when(in_previous_extract & ~is_unchanged, doc_count)).alias(
                "changed"
            ),
            sum_or_zero(when(in_previous_extract & is_unchanged, doc_count)).alias(
                "unchanged"
            ),
        )
        .withColumn(
            "vanished",
            lag("docs", 1, 0).over(extract_window) - col("changed") - col("unchanged"),
        )
    )


def estimate_monthly_volume(extracts: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count documents and estimate distinct sessions and operators, per month and overall (period ``all``).

    Only small HyperLogLog sketches per task and month are shuffled. The total is merged from the monthly sketches.
    """
    valid_df = union_all(
        filter_valid_documents(feed.clean(docs_df)).select(
            "session_id", "operator_code", "session_date"
        )
        for feed, docs_df in extracts.items()
    )
    # HLL sketches ignore empty strings, so operators are counted by their hash.
    operator_hash = when(
        col("operator_code").isNotNull(), xxhash64(upper("operator_code"))
    )
    monthly_df = valid_df.groupBy(
        coalesce(format_year_month("session_date"), lit("unknown")).alias("month")
    ).agg(
        count("*").alias("docs"),
        hll_sketch_agg(xxhash64("session_id"), SKETCH_LOG_SIZE).alias("sessions"),
        hll_sketch_agg(operator_hash, SKETCH_LOG_SIZE).alias("operators"),
    )
    return (
        monthly_df.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("docs").alias("docs"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("sessions", "operators")
            ),
        )
    )
