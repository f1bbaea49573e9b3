"""Queries that replay the recorded sync cycles in order into a new store."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros

from riglake.catalog.ledger import LEDGER
from riglake.catalog.tables import CATALOG_TABLES, ScannedCatalog
from riglake.feeds.staging import FEEDS
from riglake.feeds.sync import load_feeds
from riglake.marts.refresh import OPERATOR_ACTIVITY, refresh_operator_days
from riglake.operators.rows import create_local_df, union_all
from riglake.plans.inputs import InputData, Inputs
from riglake.service import CYCLE_COUNTS, DEFAULT_INTERVAL_S, SyncService
from riglake.sinks.store import Snapshot, Table
from riglake.sources.layers import recorded_scan
from riglake.sources.tables import cycle_times

# The only catalog columns that the rollup needs.
_COPIES = Table(
    "catalog_copies", "layer string, session_id string", key=("layer", "session_id")
)
_ROLLUP_HISTORY = replace(
    OPERATOR_ACTIVITY,
    name="operator_activity_history",
    schema=f"cycle_at timestamp, {OPERATOR_ACTIVITY.schema}",
    key=("cycle_at", *OPERATOR_ACTIVITY.key),
)
_SYNCED_TABLES = {
    **{table.name: table for table in CATALOG_TABLES},
    **{feed.table.name: feed.table for feed in FEEDS},
    "ledger": LEDGER,
}


def sync_watch_cycles(spark: SparkSession, data: InputData) -> DataFrame:
    """Run the sync service for every cycle, and return table and view row counts after each cycle."""
    inputs = Inputs(spark, data)
    service = SyncService(
        inputs.empty_store(),
        scan=lambda cycle_at: recorded_scan(inputs.layer_files, cycle_at),
        extracts=lambda cycle_at: inputs.extracts(at=cycle_at),
        keep_counts=True,
    )
    if failures := service.watch(inputs.cycle_times()):
        raise RuntimeError(f"{failures} cycles failed; the log has their errors")
    return service.store.read(CYCLE_COUNTS)


def refresh_operator_activity(spark: SparkSession, data: InputData) -> DataFrame:
    """Refresh the stored operator rollup on every cycle, and return a snapshot of it per cycle."""
    inputs = Inputs(spark, data)
    store = inputs.empty_store()
    for cycle_at in inputs.cycle_times():
        catalog = ScannedCatalog(
            inputs.layer_files.filter(col("scanned_at") == cycle_at)
        )
        store.upsert(
            {
                _COPIES: catalog.copies.join(
                    store.read(_COPIES), _COPIES.columns, "left_anti"
                )
            }
        )
        load_feeds(store, inputs.extracts(at=cycle_at))
        refresh_operator_days(store, _COPIES)
        store.upsert(
            {
                _ROLLUP_HISTORY: store.read(OPERATOR_ACTIVITY).withColumn(
                    "cycle_at", lit(cycle_at)
                )
            }
        )
    return store.read(_ROLLUP_HISTORY)


def expire_superseded_data(
    spark: SparkSession, data: InputData, keep_states: int = 2, idle_cycles: int = 3
) -> DataFrame:
    """Run the sync service for the recorded cycles followed by idle cycles, and report storage usage after each.

    Idle cycles replay each source's latest scan or extract. All statistics are collected after the cycle has
    expired superseded data. They cover the current snapshot, plus the previous snapshot's row count if retained.
    """
    inputs = Inputs(spark, data)
    recorded_times = inputs.cycle_times()
    interval = timedelta(seconds=DEFAULT_INTERVAL_S)
    idle_times = [
        last_ts + i * interval
        for last_ts in recorded_times[-1:]
        for i in range(1, idle_cycles + 1)
    ]

    def make_reader(table_name: str, ts_col: str) -> Callable[[datetime], DataFrame]:
        df = inputs.table(table_name)
        latest_ts = max(cycle_times([df.select(ts_col)]), default=None)
        return lambda ts: df.filter(
            col(ts_col) == (latest_ts if ts in idle_times else ts)
        ).withColumn(ts_col, lit(ts))

    read_files = make_reader("layer_files", "scanned_at")
    feed_readers = {
        feed: make_reader(feed.input_table, "extracted_at") for feed in FEEDS
    }
    service = SyncService(
        inputs.empty_store(),
        scan=lambda ts: recorded_scan(read_files(ts), ts),
        extracts=lambda ts: {
            feed: read_extract(ts) for feed, read_extract in feed_readers.items()
        },
        keep_states=keep_states,
    )
    report, previous = [], None
    for cycle_at in recorded_times + idle_times:
        service.run_cycle(cycle_at)
        current = service.store.snapshot()
        table_stats = _collect_table_stats(current, previous)
        for name, table in _SYNCED_TABLES.items():
            count, prev_count, max_ts = table_stats.get(name, (0, 0, None))
            report.append(
                (
                    cycle_at,
                    name,
                    count,
                    previous and prev_count,
                    max_ts,
                    service.store.stored_bytes(table),
                )
            )
        previous = current if keep_states > 1 else None
    return create_local_df(
        spark,
        report,
        "cycle_at timestamp, table_name string, row_count bigint, previous_rows bigint, newest_stamp timestamp, "
        "stored_bytes bigint",
    )


def _collect_table_stats(
    current: Snapshot, previous: Snapshot | None
) -> dict[str, list]:
    """Collect each non-empty table's row counts in both snapshots and its latest timestamp in microseconds."""

    def read_timestamps(table: Table) -> DataFrame:
        ts_micros = unix_micros(
            "loaded_at" if "loaded_at" in table.columns else "synced_at"
        )
        return current.read_beside(previous, table).select(
            "is_current", "is_previous", ts_micros.alias("stamp")
        )

    df = union_all(
        read_timestamps(table).withColumn("name", lit(name))
        for name, table in _SYNCED_TABLES.items()
    )
    stats_df = df.groupBy("name").agg(
        count_if("is_current"), count_if("is_previous"), F.max("stamp")
    )
    return {name: stats for name, *stats in stats_df.collect()}
