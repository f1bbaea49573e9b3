"""Queries over storage layer scans."""

from contextlib import closing
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, sequence

from riglake.catalog import audit, devices, layers, views
from riglake.catalog.documents import (
    FILE_COLUMNS,
    parse_files,
    get_rejected_files,
    normalize_documents,
)
from riglake.catalog.ledger import LEDGER, replay_sync_decisions, compute_sync_metrics
from riglake.catalog.sync import sync_in_batches, sync_metadata
from riglake.catalog.tables import (
    CAMERAS,
    QUARANTINE,
    SESSIONS,
    TRACKERS,
    StoredCatalog,
)
from riglake.console import register_temp_view
from riglake.operators.rows import create_local_df, union_all
from riglake.plans.inputs import InputData, Inputs
from riglake.scratch import new_scratch_path
from riglake.sinks.store import Store, Table
from riglake.sources.layers import recorded_scan


def discover_metadata_counts(spark: SparkSession, data: InputData) -> DataFrame:
    """Count the metadata files per scan and layer, using only the file listing."""
    return layers.count_discovered_files(Inputs(spark, data).table("layer_files"))


def folder_tree_totals(spark: SparkSession, data: InputData) -> DataFrame:
    """Roll up each scan by folder hierarchy to show file distribution and the most recently modified subtrees."""
    return layers.compute_folder_totals(Inputs(spark, data).table("layer_files"))


def read_metadata_files(spark: SparkSession, data: InputData) -> DataFrame:
    """Return each scanned metadata file's normalized JSON or rejection reason, and quarantine rejected files."""
    inputs = Inputs(spark, data)
    parsed_df = parse_files(inputs.layer_files)
    inputs.empty_store().upsert(
        {QUARANTINE: QUARANTINE.winners(get_rejected_files(parsed_df))}
    )
    return normalize_documents(parsed_df)


def _rebuild_table(inputs: Inputs, table: Table) -> DataFrame:
    store = inputs.empty_store()
    store.upsert({table: inputs.catalog.read(table)})
    return store.read(table)


def catalog_sessions(spark: SparkSession, data: InputData) -> DataFrame:
    """Rebuild the session table from all scans at once: one typed row per layer and session."""
    return _rebuild_table(Inputs(spark, data), SESSIONS)


def catalog_cameras(spark: SparkSession, data: InputData) -> DataFrame:
    """Rebuild the camera table from all scans at once: one row per layer, session and camera."""
    return _rebuild_table(Inputs(spark, data), CAMERAS)


def catalog_trackers(spark: SparkSession, data: InputData) -> DataFrame:
    """Rebuild the tracker table from all scans at once: one row per layer, session and tracker."""
    return _rebuild_table(Inputs(spark, data), TRACKERS)


def changed_files(spark: SparkSession, data: InputData) -> DataFrame:
    """Classify each file in each scan as new, changed or skippable, and report whether it is loaded."""
    decisions_df = replay_sync_decisions(parse_files(Inputs(spark, data).layer_files))
    return decisions_df.select(*FILE_COLUMNS, "ledger_mtime", "decision", "loaded")


def sync_run_counts(spark: SparkSession, data: InputData) -> DataFrame:
    """Return sync metrics per scan and layer: file counts by outcome, and rows written."""
    return compute_sync_metrics(Inputs(spark, data).layer_files)


def sync_metadata_incremental(spark: SparkSession, data: InputData) -> DataFrame:
    """Sync the scans incrementally into a new store, and return its sessions with device counts."""
    inputs = Inputs(spark, data)
    store = inputs.empty_store()
    for scanned_at in inputs.cycle_times(extracts=False):
        sync_metadata(store, recorded_scan(inputs.layer_files, scanned_at))
    return views.sessions_full(StoredCatalog(store.snapshot()))


def sync_metadata_backlog(
    spark: SparkSession, data: InputData, portion_files: int = 200, portions: int = 3
) -> DataFrame:
    """Sync the scans with one commit per batch, and report each commit with the resulting table row counts.

    The batch size is ``portion_files``, increased if needed to limit a run to ``portions`` commits. The first
    run stops after one commit, and a second attempt resumes from the committed state.
    """
    inputs = Inputs(spark, data)
    store_path = new_scratch_path(spark, "store")
    tables = {
        "session_rows": SESSIONS,
        "camera_rows": CAMERAS,
        "tracker_rows": TRACKERS,
        "ledger_rows": LEDGER,
    }
    scan_times = inputs.cycle_times(extracts=False)
    initial_runs = [
        (ts, attempt, max_commits)
        for ts in scan_times[:1]
        for attempt, max_commits in ((1, 1), (2, None))
    ]
    commits = []
    changed_key_dfs = [
        create_local_df(spark, [], "table_name string, key array<string>, number int")
    ]
    for scanned_at, attempt, max_commits in initial_runs + [
        (ts, 1, None) for ts in scan_times[1:]
    ]:
        store = Store(spark, store_path)
        previous_snapshot = store.snapshot()
        scan = recorded_scan(inputs.layer_files, scanned_at)
        with closing(
            sync_in_batches(
                store, scan, lambda backlog: max(portion_files, -(-backlog // portions))
            )
        ) as run:
            for commit_no, batch_counts in enumerate(islice(run, max_commits), start=1):
                current_snapshot = store.snapshot()
                for name, table in tables.items():
                    keys_df = current_snapshot.changed_keys(
                        table, previous_snapshot.last_batch(table)
                    )
                    changed_key_dfs.append(
                        keys_df.select(lit(name), array(*table.key), lit(len(commits)))
                    )
                commits.append(
                    (len(commits), scanned_at, attempt, commit_no, *batch_counts)
                )
                previous_snapshot = current_snapshot

    # Rows are never deleted, so a table's row count after a commit is its cumulative distinct key count.
    row_counts_df = (
        union_all(
            keys_df.toDF(*changed_key_dfs[0].columns) for keys_df in changed_key_dfs
        )
        .groupBy("table_name", "key")
        .agg(F.min("number").alias("first"))
        .select(
            "table_name", explode(sequence("first", lit(len(commits)))).alias("number")
        )
        .groupBy("number")
        .agg(*(count_if(col("table_name") == name).alias(name) for name in tables))
    )
    schema = "number int, scanned_at timestamp, attempt int, commit_no int, files_read bigint, files_loaded bigint"
    return (
        create_local_df(spark, commits, schema)
        .join(row_counts_df, "number", "left")
        .fillna(0)
        .drop("number")
    )


def layer_storage_growth(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the capture volume in gigabytes per layer and scan, with additions and removals."""
    inputs = Inputs(spark, data)
    return layers.compute_storage_growth(inputs.layer_files, inputs.feed_sessions)


def missed_metadata_edits(spark: SparkSession, data: InputData) -> DataFrame:
    """Find files whose content changed but that a sync skipped because the mtime difference was too small."""
    return audit.find_missed_updates(Inputs(spark, data).layer_files)


def orphaned_catalog_sessions(spark: SparkSession, data: InputData) -> DataFrame:
    """Find catalog sessions whose metadata file is now missing, invalid or assigned to another session."""
    return audit.find_orphaned_sessions(Inputs(spark, data).layer_files)


def metadata_retry_backlog(spark: SparkSession, data: InputData) -> DataFrame:
    """List the files that every sync retries without success, with the reason and when they started failing."""
    return audit.get_retry_backlog(Inputs(spark, data).layer_files)


def metadata_key_edits(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the metadata change log: each top-level key that changed between scans, with old and new values."""
    return audit.diff_top_level_keys(Inputs(spark, data).layer_files)


def sessions_full(spark: SparkSession, data: InputData) -> DataFrame:
    """Return each layer's sessions with camera and tracker counts, and register the ``sessions_full`` view."""
    return register_temp_view(
        "sessions_full", views.sessions_full(Inputs(spark, data).catalog)
    )


def sessions_full_distinct(spark: SparkSession, data: InputData) -> DataFrame:
    """Return one row per session across layers, with its distinct camera and tracker slots."""
    return views.merge_sessions_across_layers(Inputs(spark, data).catalog)


def layer_funnel(spark: SparkSession, data: InputData) -> DataFrame:
    """Count the sessions that reached each storage layer and those that skipped one, per capture month."""
    return layers.compute_promotion_funnel(Inputs(spark, data).catalog.sessions)


def layer_promotion_lag(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute the session promotion lag between consecutive storage layers."""
    return layers.compute_promotion_lag(Inputs(spark, data).layer_files)


def layer_metadata_drift(spark: SparkSession, data: InputData) -> DataFrame:
    """Find the metadata fields that changed when a session was promoted to the next layer."""
    return layers.detect_promotion_drift(
        views.sessions_full(Inputs(spark, data).catalog)
    )


def device_usage(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the inventory of cameras and trackers by serial number."""
    return devices.build_device_inventory(Inputs(spark, data).catalog)


def device_sharing_groups(spark: SparkSession, data: InputData) -> DataFrame:
    """Group sessions by shared hardware to show the potential impact of a faulty device."""
    return devices.group_sessions_by_shared_devices(Inputs(spark, data).catalog)
