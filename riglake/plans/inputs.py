"""Input sources and shared derived datasets for the named queries."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riglake.catalog.tables import Catalog, ScannedCatalog, StoredCatalog
from riglake.feeds.staging import FEEDS, OPERATORS, Feed
from riglake.feeds.tables import ExtractedStaging, Staging, StoredStaging
from riglake.lake.base import Lake
from riglake.lake.by_day import DailyLake
from riglake.lake.by_session import SessionLake
from riglake.marts.datasets import Marts
from riglake.marts.fact import build_operator_dimension
from riglake.operators.rows import create_local_df
from riglake.schemas import GRIPPER_TABLES, SAMPLE_TABLES, TRACKER_TABLE
from riglake.scratch import new_scratch_path
from riglake.session import configure
from riglake.sinks.store import Snapshot, Store
from riglake.sources.tables import cycle_times, read_table, table_path
from riglake.sources.uploads import Uploads
from riglake.storage import StoragePath


@dataclass(frozen=True)
class Sources:
    """A ``folder`` of input tables, and optional live sources that override some of them.

    ``lake`` provides the samples, ``store`` the catalog and staging tables, and ``uploads`` the upload area.
    """

    folder: str | None = None
    lake: Lake | None = None
    store: Snapshot | None = None
    uploads: Uploads | None = None


# A string is interpreted as the path to a folder of input tables.
InputData = str | Sources


class MissingSourceError(LookupError):
    """Raised when a query reads a table that none of the configured sources provides."""


class Inputs:
    """Accessors for query inputs. They are lazy unless documented otherwise, so a query reads only what it uses."""

    def __init__(self, spark: SparkSession, data: InputData):
        self.spark = configure(spark)
        self.sources = data if isinstance(data, Sources) else Sources(data)

    def table(self, name: str, session_ids: Sequence[str] | None = None) -> DataFrame:
        """Read an input table. ``session_ids`` lets a lake prune other sessions; callers must still filter."""
        if self.sources.lake and name in SAMPLE_TABLES:
            return self.sources.lake.read(name, session_ids)
        if self.sources.folder is None:
            raise MissingSourceError(f"none of the given sources holds {name}")
        return read_table(self.spark, self.sources.folder, name)

    @cached_property
    def tracked_sessions(self) -> DataFrame:
        """The session_id values in the tracker table; empty if the table does not exist yet."""
        if self.sources.lake:
            return self.sources.lake.sessions(TRACKER_TABLE)
        if (
            self.sources.folder
            and not StoragePath(
                self.spark, table_path(self.sources.folder, TRACKER_TABLE)
            ).exists()
        ):
            return create_local_df(self.spark, [], "session_id string")
        return self.tracker.select("session_id")

    @cached_property
    def tracker(self) -> DataFrame:
        return self.table(TRACKER_TABLE)

    @cached_property
    def grippers(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in GRIPPER_TABLES}

    @property
    def samples(self) -> dict[str, DataFrame]:
        return {TRACKER_TABLE: self.tracker, **self.grippers}

    @cached_property
    def uploads(self) -> Uploads:
        return self.sources.uploads or Uploads(self.table("raw_session_files"))

    @cached_property
    def layer_files(self) -> DataFrame:
        return self.table("layer_files")

    def extracts(
        self, feeds: tuple[Feed, ...] = FEEDS, at: datetime | None = None
    ) -> dict[Feed, DataFrame]:
        """Return the documents of the given feeds, optionally filtered to the extract timestamp ``at``."""
        predicate = lit(True) if at is None else col("extracted_at") == at
        return {feed: self.table(feed.input_table).filter(predicate) for feed in feeds}

    def cycle_times(
        self, *, scans: bool = True, extracts: bool = True
    ) -> list[datetime]:
        """Collect the timestamps of the recorded scans and extracts in ascending order."""
        timestamp_dfs = (
            [self.table("layer_files").select("scanned_at")] if scans else []
        )
        timestamp_dfs += [
            self.table(feed.input_table).select("extracted_at")
            for feed in FEEDS
            if extracts
        ]
        return cycle_times(timestamp_dfs)

    @cached_property
    def staging(self) -> Staging:
        """The staging tables, read from the store if one is configured and otherwise derived from all extracts."""
        if self.sources.store:
            return StoredStaging(self.sources.store)
        return ExtractedStaging(lambda feed: self.table(feed.input_table))

    def staged(self, feed: Feed) -> DataFrame:
        return self.staging.read(feed)

    @property
    def feed_sessions(self) -> DataFrame:
        return self.staging.sessions

    @cached_property
    def operators(self) -> DataFrame:
        return build_operator_dimension(self.staged(OPERATORS))

    @cached_property
    def catalog(self) -> Catalog:
        """The catalog, read from the store if one is configured and otherwise derived from all scans."""
        return (
            StoredCatalog(self.sources.store)
            if self.sources.store
            else ScannedCatalog(self.layer_files)
        )

    @cached_property
    def marts(self) -> Marts:
        return Marts(self.catalog, self.staging)

    def empty_store(self) -> Store:
        """Create an empty store in the checkpoint folder."""
        return Store(self.spark, new_scratch_path(self.spark, "store"))

    def empty_session_lake(self) -> SessionLake:
        """Create a session-partitioned lake in the checkpoint folder and eagerly register it in a unique namespace."""
        return SessionLake(
            self.spark, new_scratch_path(self.spark, "lake"), f"lake_{uuid.uuid4().hex}"
        ).declare()

    def empty_daily_lake(self) -> DailyLake:
        """Create a day-partitioned lake in the checkpoint folder."""
        return DailyLake(self.spark, new_scratch_path(self.spark, "lake"))
