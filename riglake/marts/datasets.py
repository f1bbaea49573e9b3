"""The six base tables and the five BI views over them, exposed under their SQL names."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from riglake.catalog import views
from riglake.catalog.tables import CATALOG_TABLES, Catalog, StoredCatalog
from riglake.feeds.staging import FEEDS, OPERATORS
from riglake.feeds.tables import Staging, StoredStaging
from riglake.marts.activity import operator_days, aggregate_daily_rig_activity
from riglake.marts.fact import narrow_fact, build_operator_dimension, build_session_fact
from riglake.sinks.store import Snapshot


@dataclass(frozen=True)
class Marts:
    """Lazy views over a catalog and the three staging tables."""

    catalog: Catalog
    staging: Staging

    @classmethod
    def from_store(cls, snapshot: Snapshot) -> "Marts":
        return cls(StoredCatalog(snapshot), StoredStaging(snapshot))

    @cached_property
    def sessions_full(self) -> DataFrame:
        return views.sessions_full(self.catalog)

    @cached_property
    def operators(self) -> DataFrame:
        return build_operator_dimension(self.staging.read(OPERATORS))

    @property
    def feed_sessions(self) -> DataFrame:
        return self.staging.sessions

    @cached_property
    def fact(self) -> DataFrame:
        return build_session_fact(
            self.feed_sessions, self.operators, self.sessions_full
        )

    @cached_property
    def narrow_fact(self) -> DataFrame:
        return narrow_fact(self.feed_sessions, self.operators, self.catalog.copies)

    def by_name(self) -> dict[str, DataFrame]:
        return {
            **{table.name: self.catalog.read(table) for table in CATALOG_TABLES},
            **{feed.table.name: self.staging.read(feed) for feed in FEEDS},
            "sessions_full": self.sessions_full,
            "dim_operators": self.operators,
            "fact_capture_sessions": self.fact,
            "operator_activity_daily": operator_days(self.narrow_fact),
            "rig_activity_daily": aggregate_daily_rig_activity(self.narrow_fact),
        }
