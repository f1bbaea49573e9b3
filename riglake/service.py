"""Sync service: each cycle syncs metadata, loads the feeds, and exposes the result as SQL views."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from riglake.catalog.sync import SYNC_BATCH_SIZE, sync_metadata
from riglake.concurrency import running
from riglake.console import register_temp_views
from riglake.feeds.staging import Feed
from riglake.feeds.sync import load_feeds
from riglake.marts.datasets import Marts
from riglake.marts.refresh import refresh_operator_days
from riglake.operators.rows import union_tagged
from riglake.scratch import scratch_scope
from riglake.sinks.store import Store, Table
from riglake.sinks.versions import RETAINED_VERSIONS
from riglake.sources.layers import LayerScan

log = logging.getLogger(__name__)

DEFAULT_INTERVAL_S = 60

CYCLE_COUNTS = Table(
    "cycle_counts",
    "cycle_at timestamp, dataset string, row_count bigint",
    key=("cycle_at", "dataset"),
)


@dataclass(frozen=True)
class SyncService:
    """Keeps a store up to date. All state lives in the store, so a restarted service resumes where it left off.

    ``scan`` and ``extracts`` return the inputs for a given cycle time. ``keep_rollup`` also maintains the
    stored operator rollup, and ``keep_counts`` records each dataset's row count after every cycle. Snapshots
    of the last ``keep_states`` cycles are retained, and a long sync commits after every ``portion_files`` files.
    """

    store: Store
    scan: Callable[[datetime], LayerScan]
    extracts: Callable[[datetime], Mapping[Feed, DataFrame]]
    keep_rollup: bool = False
    keep_counts: bool = False
    keep_states: int = RETAINED_VERSIONS
    portion_files: int = SYNC_BATCH_SIZE

    def serve(self) -> dict[str, DataFrame]:
        """Register temp views for the latest version. Tables that were never written appear as empty views."""
        datasets = Marts.from_store(self.store.snapshot()).by_name()
        register_temp_views(datasets)
        return datasets

    def run_cycle(self, cycle_at: datetime) -> None:
        """Sync metadata and feeds, refresh the views, and expire old versions."""
        with scratch_scope(self.store.spark):
            self._sync(cycle_at)
        self.store.expire(self.keep_states)

    def _sync(self, cycle_at: datetime) -> None:
        """Sync metadata and write feeds concurrently, committing the feeds only after the metadata sync succeeds."""
        scan = self.scan(cycle_at)
        with running(
            self.store.spark,
            lambda: sync_metadata(self.store, scan, self.portion_files),
        ) as metadata_future:
            if extracts := self.extracts(cycle_at):
                load_feeds(self.store, extracts, cycle_at, after=metadata_future)
        datasets = self.serve()
        if self.keep_rollup:
            refresh_operator_days(self.store)
        if self.keep_counts:
            counts = {
                name: df.agg(count("*").alias("row_count"))
                for name, df in datasets.items()
            }
            self.store.upsert(
                {
                    CYCLE_COUNTS: union_tagged(counts, "dataset").withColumn(
                        "cycle_at", lit(cycle_at)
                    )
                }
            )

    def watch(self, cycle_times: Iterable[datetime]) -> int:
        """Run one cycle per timestamp and return the failure count. Failures are logged and do not stop the loop."""
        self.serve()
        failures = 0
        for cycle_at in cycle_times:
            start_time = time.monotonic()
            try:
                self.run_cycle(cycle_at)
            except Exception:
                failures += 1
                log.exception("the cycle of %s failed", cycle_at)
            else:
                log.info(
                    "the cycle of %s took %.1f s",
                    cycle_at,
                    time.monotonic() - start_time,
                )
        return failures


def iter_cycle_times(interval_s: float = DEFAULT_INTERVAL_S) -> Iterator[datetime]:
    """The current time, again and again, with a pause between the end of one cycle and the next."""
    while True:
        yield datetime.now(timezone.utc)
        time.sleep(interval_s)
