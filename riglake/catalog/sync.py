"""Sync scanned metadata files into the stored catalog. Each file is parsed once for all tables."""

import logging
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riglake.catalog.documents import FILE_COLUMNS, accepted, flatten_files
from riglake.catalog.ledger import LEDGER, get_pending_files
from riglake.catalog.tables import (
    CAMERAS,
    CATALOG_TABLES,
    QUARANTINE,
    SESSIONS,
    TRACKERS,
    with_source_file_ordering,
    build_table_rows,
)
from riglake.operators.numbering import with_row_number
from riglake.operators.rows import first_per_key
from riglake.scratch import Workspace
from riglake.sinks.store import DELETED_COLUMN, Store, Table
from riglake.sources.layers import LayerScan

log = logging.getLogger(__name__)

# Files per batch: large enough to keep a cluster busy between commits, small enough to reprocess after an interruption.
SYNC_BATCH_SIZE = 1_000_000

# Folders that the latest scan could not fully list.
SCAN_ERRORS = Table(
    "scan_errors",
    "file_path string, layer string, scanned_at timestamp, error string",
    key=("file_path", "error"),
)


class SyncBatch(NamedTuple):
    files_read: int
    files_loaded: int


def sync_metadata(
    store: Store, scan: LayerScan, portion_files: int = SYNC_BATCH_SIZE
) -> int:
    """Upsert the contents of the scan's new and changed metadata files, and return the number of files read.

    The ledger is committed last, so after an interruption the next sync reloads any file it has not recorded.
    This is safe because the upserts are idempotent. Rejected files are quarantined until they load and are
    left out of the ledger so that they are retried. Catalog rows are never deleted.
    """
    return sum(
        batch.files_read
        for batch in sync_in_batches(store, scan, lambda _pending_count: portion_files)
    )


def sync_in_batches(
    store: Store, scan: LayerScan, get_batch_size: Callable[[int], int]
) -> Iterator[SyncBatch]:
    """Sync as in :func:`sync_metadata`, yielding after each commit. ``get_batch_size`` takes the pending file count.

    Batches run from the oldest file to the newest, so the final tables do not depend on the batch size.
    """
    if scan.errors is not None:
        _record_errors(store, scan.errors)
    with Workspace(store.spark) as workspace:
        pending, pending_count = workspace.counted(
            get_pending_files(scan.listing, store.read(LEDGER))
        )
        log.info("%d metadata files are new or changed", pending_count)
        batch_size = get_batch_size(pending_count)
        batches = [pending] if pending_count else []
        if pending_count > batch_size:
            numbered = with_row_number(pending, ["mtime", "file_path"], "place")
            row_num = col("place")
            batches = (
                numbered.filter(row_num.between(offset + 1, offset + batch_size))
                for offset in range(0, pending_count, batch_size)
            )
        for index, batch in enumerate(batches):
            yield SyncBatch(
                min(batch_size, pending_count - index * batch_size),
                _store_files(store, scan.fetch(batch)),
            )


def _record_errors(store: Store, errors: DataFrame) -> None:
    previous_errors = store.read(SCAN_ERRORS)
    if error_count := errors.count():
        log.warning(
            "%d folders could not be listed in full; %s names them",
            error_count,
            SCAN_ERRORS.name,
        )
    if error_count or not previous_errors.isEmpty():
        store.upsert({SCAN_ERRORS: SCAN_ERRORS.replacing(previous_errors, errors)})


def _store_files(store: Store, files: DataFrame) -> int:
    """Upsert files and return the number loaded. Most cycles only retry invalid files and must not write empty batches."""
    with Workspace(store.spark) as workspace:
        flattened, loaded_count = workspace.counted(
            flatten_files(files), col("status") == "ok"
        )
        quarantine_changes = _build_quarantine_changes(flattened)
        steps = [{QUARANTINE: quarantine_changes}]
        if loaded_count:
            quarantined = store.read(QUARANTINE).select(
                "file_path", lit(True).alias("is_held")
            )
            rejected_or_recovered = quarantine_changes.join(
                quarantined, "file_path", "left"
            ).filter(~col(DELETED_COLUMN) | col("is_held"))
            steps = [
                {SESSIONS: build_table_rows(flattened, SESSIONS)},
                {
                    table: build_table_rows(flattened, table)
                    for table in (CAMERAS, TRACKERS)
                }
                | {QUARANTINE: rejected_or_recovered},
                {
                    LEDGER: accepted(flattened).withColumn(
                        "synced_at", col("scanned_at")
                    )
                },
            ]
        store.upsert(*steps, reloaded=[QUARANTINE])
    return loaded_count


def _build_quarantine_changes(flattened: DataFrame) -> DataFrame:
    """Return a quarantine upsert for each rejected file and a delete marker for each valid one."""
    return flattened.select(
        *FILE_COLUMNS,
        col("status").alias("reason"),
        (col("status") == "ok").alias(DELETED_COLUMN),
    )


def merge_files(store: Store, files: DataFrame) -> None:
    """Merge scanned files into the catalog without a ledger, keeping the latest per key regardless of arrival order."""
    with Workspace(store.spark) as workspace:
        flattened = workspace.materialize(flatten_files(files))
        changes = {
            with_source_file_ordering(table): build_table_rows(flattened, table)
            for table in CATALOG_TABLES
        }
        quarantine_changes = first_per_key(
            _build_quarantine_changes(flattened),
            QUARANTINE.key,
            QUARANTINE.winner_first,
        )
        store.upsert(changes | {QUARANTINE: quarantine_changes})
