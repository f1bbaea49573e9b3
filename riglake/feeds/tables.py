"""Read staging tables and merged sessions from a store or directly from extracts."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from riglake.feeds.sessions import merge_extracts, merge_feeds
from riglake.feeds.staging import SESSION_FEEDS, SESSION_STATS, STOP_REPORTS, Feed
from riglake.sinks.store import Snapshot


class Staging(ABC):
    """Source-independent interface to the three staging tables."""

    @abstractmethod
    def read(self, feed: Feed) -> DataFrame:
        """Read a feed's staging table."""

    @cached_property
    def sessions(self) -> DataFrame:
        """Sessions deduplicated across feeds, keeping the entire row from the highest-priority feed."""
        return merge_feeds(self.read(STOP_REPORTS), self.read(SESSION_STATS))


class StoredStaging(Staging):
    """Staging tables read from a store snapshot."""

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot

    def read(self, feed: Feed) -> DataFrame:
        return self._snapshot.read(feed.table)


class ExtractedStaging(Staging):
    """Staging tables built from any number of extracts. Each feed's documents are loaded lazily on read."""

    def __init__(self, documents: Callable[[Feed], DataFrame]):
        self._documents = documents

    def read(self, feed: Feed) -> DataFrame:
        return feed.stage(self._documents(feed))

    @cached_property
    def sessions(self) -> DataFrame:
        return merge_extracts({feed: self._documents(feed) for feed in SESSION_FEEDS})
