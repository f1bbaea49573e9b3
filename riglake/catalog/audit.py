"""Audit reports for source file issues that are not visible in the catalog.

The sync never deletes rows, relies on modification times, retries invalid files indefinitely and keeps only the
latest content. This is almost always correct; these reports find the exceptions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode_outer,
    isnull,
    lag,
    last,
    map_zip_with,
    max_by,
    md5,
    struct,
    to_json,
    transform_values,
    try_parse_json,
    when,
)

from riglake.catalog.documents import (
    FILE_COLUMNS,
    accepted,
    parse_files,
    normalize_documents,
)
from riglake.catalog.ledger import replay_sync_decisions
from riglake.catalog.tables import SESSION_KEY
from riglake.functions import json
from riglake.operators.rows import first_per_key, join_lookup
from riglake.operators.sequences import cumulative_window
from riglake.scratch import materialize


def find_orphaned_sessions(files: DataFrame) -> DataFrame:
    """Return catalogued sessions that no longer have a valid file in their layer's latest scan.

    Each row gives the session's last known file and its current state: ``vanished`` (no longer listed),
    ``broken`` (invalid) or ``reassigned`` (now belongs to another session).
    """
    parsed = materialize(parse_files(files).drop("file_text", "document"))
    latest_scans = parsed.groupBy("layer").agg(F.max("scanned_at").alias("latest_scan"))
    last_seen = first_per_key(
        accepted(parsed),
        SESSION_KEY,
        list(map(desc, ["scanned_at", "mtime", "file_path"])),
    )
    orphans = join_lookup(last_seen, latest_scans, ["layer"]).filter(
        col("scanned_at") < col("latest_scan")
    )
    statuses = parsed.select(
        "file_path",
        col("scanned_at").alias("latest_scan"),
        col("status").alias("status_now"),
    )
    current_status = col("status_now")
    return orphans.join(statuses, ["file_path", "latest_scan"], "left").select(
        *SESSION_KEY,
        col("file_path").alias("last_path"),
        col("scanned_at").alias("last_seen_at"),
        when(current_status.isNull(), "vanished")
        .when(current_status == "ok", "reassigned")
        .otherwise("broken")
        .alias("fate"),
    )


def find_missed_updates(files: DataFrame) -> DataFrame:
    """Return files that a sync skipped even though their content had changed since the last load.

    The result has one row per file and scan, with the timestamp of the stale load. Only a hash of each
    file's content is shuffled.
    """
    decisions = replay_sync_decisions(
        normalize_documents(parse_files(files)).withColumn(
            "digest", md5("metadata_json")
        )
    )
    history_window = cumulative_window(
        Window.partitionBy("file_path").orderBy("scanned_at")
    )
    last_load = last(
        when(col("loaded"), struct("scanned_at", "digest")), ignorenulls=True
    ).over(history_window)
    return (
        decisions.withColumn("last_load", last_load)
        .filter(
            (col("decision") == "skipped")
            & ~col("digest").eqNullSafe(col("last_load.digest"))
        )
        .select(
            *FILE_COLUMNS,
            "ledger_mtime",
            "status",
            col("last_load.scanned_at").alias("loaded_at"),
        )
    )


def get_retry_backlog(files: DataFrame) -> DataFrame:
    """Return files that fail to load in each layer's latest scan, with their failure start time and attempt count.

    ``was_loaded`` flags files that loaded previously, so the catalog still shows their earlier content.
    """
    scanned_at = col("scanned_at")
    has_failed = (col("decision") != "skipped") & ~col("loaded")
    last_ok_at = F.max(when(~has_failed, scanned_at)).over(
        Window.partitionBy("file_path")
    )
    latest_scans = files.groupBy("layer").agg(F.max(scanned_at).alias("last_tried_at"))
    failing_files = (
        replay_sync_decisions(parse_files(files))
        .withColumn("last_fine", last_ok_at)
        .filter(isnull("last_fine") | (scanned_at > col("last_fine")))
        .groupBy("file_path")
        .agg(
            max_by("layer", scanned_at).alias("layer"),
            max_by("status", scanned_at).alias("reason"),
            F.min(scanned_at).alias("failing_since"),
            F.max(scanned_at).alias("last_tried_at"),
            count("*").alias("attempts"),
            F.max("last_fine").isNotNull().alias("was_loaded"),
        )
    )
    return join_lookup(failing_files, latest_scans, ["layer", "last_tried_at"]).select(
        *failing_files.columns
    )


def diff_top_level_keys(files: DataFrame) -> DataFrame:
    """Return the top-level keys ``added``, ``removed`` or ``changed`` since each file's previous valid version.

    Values are compared and returned as compact JSON, so differences in whitespace, key order or escaping are
    ignored. Only the few files that differ from their previous version are fully parsed.
    """

    def parse_entries(text_col: str) -> Column:
        document = try_parse_json(json.null_non_finite(col(text_col)))
        return transform_values(json.members(document), lambda _, value: to_json(value))

    old = col("pair.old_value")
    new = col("pair.new_value")
    value_pairs = map_zip_with(
        parse_entries("earlier_text"),
        parse_entries("file_text"),
        lambda _, before, after: struct(
            before.alias("old_value"), after.alias("new_value")
        ),
    )
    return (
        accepted(parse_files(files))
        .withColumn(
            "earlier_text",
            lag("file_text").over(
                Window.partitionBy("file_path").orderBy("scanned_at")
            ),
        )
        .filter(col("earlier_text") != col("file_text"))
        .select(
            "scanned_at",
            "file_path",
            "session_id",
            explode_outer(value_pairs).alias("meta_key", "pair"),
        )
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "edit",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed"),
        )
        .select("scanned_at", "file_path", "session_id", "meta_key", "edit", "pair.*")
    )
