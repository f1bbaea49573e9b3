"""The scan ledger, which tracks each loaded file's modification time so that unchanged files can be skipped."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count_if,
    inline_outer,
    lag,
    last,
    lit,
    when,
)

from riglake.catalog.documents import (
    DEVICE_KINDS,
    DEVICE_SOURCE_KEYS,
    discover_metadata_files,
    parse_files,
    slots,
)
from riglake.operators.sequences import preceding_window, cumulative_window
from riglake.sinks.store import Table

# File servers round modification times, so differences of up to this many seconds are ignored.
MTIME_TOLERANCE_S = 1.0

LEDGER = Table(
    "scan_ledger",
    "file_path string, mtime double, synced_at timestamp",
    key=("file_path",),
)


def classify_file_change(mtime: Column, ledger_mtime: Column) -> Column:
    """Return ``new`` if not in the ledger, ``changed`` if the mtimes differ beyond the tolerance, else ``skipped``."""
    has_changed = F.abs(mtime - ledger_mtime) > MTIME_TOLERANCE_S
    return (
        when(ledger_mtime.isNull(), "new")
        .when(has_changed, "changed")
        .otherwise("skipped")
    )


def get_pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the new or changed metadata files in a single scan."""
    ledger_entries = ledger.select("file_path", col("mtime").alias("ledger_mtime"))
    return (
        discover_metadata_files(listing)
        .join(ledger_entries, "file_path", "left")
        .filter(classify_file_change(col("mtime"), col("ledger_mtime")) != "skipped")
        .drop("ledger_mtime")
    )


def replay_sync_decisions(parsed: DataFrame) -> DataFrame:
    """Simulate syncing each scan in order, adding the ``ledger_mtime``, ``decision`` and ``loaded`` columns.

    A path's ledger entry depends on every earlier decision, because small mtime changes accumulate until one
    triggers a load. Even so, any number of scans can be replayed with one shuffle. Only a valid file whose mtime
    differs from its previous valid mtime can update the entry, and a change of more than twice the tolerance
    always does. Each path's history is therefore split into segments (``_episode``) starting at these large
    changes, and only the few small changes within a segment need a sequential fold.
    """
    mtime = col("mtime")
    is_valid = col("status") == "ok"
    file_window = Window.partitionBy("file_path").orderBy("scanned_at")
    segment_window = Window.partitionBy("file_path", "_episode").orderBy("scanned_at")

    last_valid_mtime = col("_last_valid")
    starts_segment = is_valid & (
        last_valid_mtime.isNull()
        | (F.abs(mtime - last_valid_mtime) > 2 * MTIME_TOLERANCE_S)
    )
    changed_mtimes = collect_list(
        when(is_valid & ~mtime.eqNullSafe(last_valid_mtime), mtime)
    ).over(cumulative_window(segment_window))
    updated_ledger_mtime = aggregate(
        "_moves",
        lit(None).cast("double"),
        lambda acc, new_mtime: when(
            classify_file_change(new_mtime, acc) == "skipped", acc
        ).otherwise(new_mtime),
    )
    return (
        parsed.withColumn(
            "_last_valid",
            last(when(is_valid, mtime), True).over(preceding_window(file_window)),
        )
        .withColumn(
            "_episode", count_if(starts_segment).over(cumulative_window(file_window))
        )
        .withColumn("_moves", changed_mtimes)
        .withColumn("_entry", updated_ledger_mtime)
        .select(*parsed.columns, lag("_entry").over(file_window).alias("ledger_mtime"))
        .withColumn("decision", classify_file_change(mtime, col("ledger_mtime")))
        .withColumn("loaded", is_valid & (col("decision") != "skipped"))
    )


def compute_sync_metrics(files: DataFrame) -> DataFrame:
    """Count files by sync decision, failed files and distinct rows written, per scan and layer.

    Each file produces one row, plus one row per device if it was loaded. Grouping by the target catalog key
    deduplicates the written rows and counts the files in the same aggregation.
    """
    loaded = col("loaded")
    decision = col("decision")
    kind = col("device_kind")
    outcomes = {
        "new_files": decision == "new",
        "modified_files": decision == "changed",
        "skipped_files": decision == "skipped",
        "failed_files": (decision != "skipped") & ~loaded,
    }
    file_and_device_entries = when(loaded, concat(array(lit(None)), slots()))
    counts_by_key = (
        replay_sync_decisions(parse_files(files, *DEVICE_SOURCE_KEYS))
        .select("*", inline_outer(file_and_device_entries))
        .groupBy(
            "scanned_at",
            "layer",
            when(loaded, col("session_id")).alias("session_id"),
            kind,
            "slot",
        )
        .agg(
            *(
                count_if(kind.isNull() & condition).alias(name)
                for name, condition in outcomes.items()
            )
        )
    )
    return counts_by_key.groupBy("scanned_at", "layer").agg(
        *(F.sum(name).alias(name) for name in outcomes),
        count_if(kind.isNull() & col("session_id").isNotNull()).alias(
            "sessions_written"
        ),
        *(
            count_if(kind == device.name).alias(f"{device.plural}_written")
            for device in DEVICE_KINDS
        ),
    )
