"""Lake layout with three Spark catalog tables, each partitioned by session."""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, pairwise
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    raise_error,
    regexp_extract,
    replace,
    url_decode,
    when,
)

from riglake.concurrency import run_concurrently
from riglake.lake.base import Lake
from riglake.operators.numbering import with_row_number
from riglake.operators.rows import create_local_df, union_all, union_tagged
from riglake.schemas import SAMPLE_SCHEMAS
from riglake.scratch import Workspace, materialize
from riglake.sinks.partitions import (
    HIVE_DEFAULT_PARTITION,
    add_partitions,
    partition_name,
)
from riglake.sources.folders import UNLISTABLE, list_tree
from riglake.sources.parquet_files import with_value_range
from riglake.storage import StoragePath, escape_glob

DEFAULT_NAMESPACE = "robotics"

_PARTITION_PREFIX = "session_id="
_PARTITIONS_PER_STATEMENT = 500
# Spark keeps a scan's file listing in driver memory, so row counts scan about this many partitions at a time.
PARTITIONS_PER_SCAN = 25_000


class SessionExistsError(RuntimeError):
    """Raised on an attempt to overwrite an existing session, which only the daily layout supports."""


class SessionLake(Lake):
    """Parquet tables at ``<root>/<table>/session_id=<id>/``, named ``<namespace>.<table>`` in SQL.

    Any engine that supports Hive partitioning can read them. Sessions are immutable once written. The lake
    discovers partitions from storage and never lists them through the catalog.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
    ):
        if not (namespace.isascii() and namespace.isidentifier()):
            raise ValueError(f"not a plain namespace name: {namespace!r}")
        super().__init__(spark, root)
        self.namespace = namespace

    def name_of(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def declare(self) -> Self:
        """Create the namespace and tables if missing, and recover existing partitions for newly created tables."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {{root}}",
            root=self.root,
        )
        database_location = unquote(
            self.spark.catalog.getDatabase(self.namespace).locationUri
        )
        if StoragePath(self.spark, database_location).qualified() != unquote(self.root):
            raise ValueError(
                f"the namespace {self.namespace} already stands for {database_location}"
            )
        for table, schema in SAMPLE_SCHEMAS.items():
            if self._is_declared(table):
                continue
            folder = StoragePath(self.spark, f"{self.root}/{table}")
            folder.make_folder()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name_of(table)} ({schema.toDDL()}) "
                "USING parquet PARTITIONED BY (session_id) LOCATION {folder}",
                folder=folder.uri,
            )
            self.spark.catalog.recoverPartitions(self.name_of(table))
        return self

    def has_partitions(self) -> bool:
        """Check whether any session partition exists in storage, even if it is not registered in the catalog."""
        return any(
            StoragePath(self.spark, f"{self.root}/{table}").holds_name(
                _PARTITION_PREFIX
            )
            for table in SAMPLE_SCHEMAS
        )

    def _is_declared(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name_of(table))

    def _folder_of(self, table: str, session_id: str) -> str:
        return f"{self.root}/{table}/{partition_name('session_id', session_id)}"

    def read(self, table: str, session_ids: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or read the given sessions directly by path without listing other partitions."""
        base_path = f"{self.root}/{table}"
        schema = SAMPLE_SCHEMAS[table]
        requested_paths = (
            {base_path}
            if session_ids is None
            else {self._folder_of(table, session_id) for session_id in session_ids}
        )
        paths = [
            escape_glob(path)
            for path in sorted(requested_paths)
            if StoragePath(self.spark, path).exists()
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def sessions(self, table: str) -> DataFrame:
        """Return session IDs by listing partition folders in a Spark task, without opening data files."""
        return self._entries(table, levels=1).filter("is_folder").select("session_id")

    def extents(self, table: str) -> DataFrame:
        """Return one extent per data file. Files are listed eagerly, and both listing and reading run on executors."""
        is_data_file = (
            ~col("is_folder") & (col("size") > 0) & col("path").rlike("^/[^/]+/[^._]")
        )
        files_df = materialize(
            self._entries(table, levels=2)
            .filter(is_data_file)
            .select("session_id", "location")
        )
        ranges_df = with_value_range(files_df, "timestamp_ns").drop("location")
        return ranges_df.withColumnsRenamed(
            {"least": "first_ns", "greatest": "last_ns"}
        )

    def _entries(self, table: str, levels: int) -> DataFrame:
        """List a table's partitions to the given depth, adding the session_id parsed from each entry's path."""
        escaped_id = regexp_extract(
            "path",
            rf"^/{_PARTITION_PREFIX}(?!{HIVE_DEFAULT_PARTITION}(?:/|\z))([^/]*)",
            1,
        )
        session_id = url_decode(replace(escaped_id, lit("+"), lit("%2B")))
        listing_error_check = when(
            col("error") == UNLISTABLE,
            raise_error(f"cannot list the sessions of {table}"),
        )
        is_partition_entry = listing_error_check.otherwise(
            col("path").startswith(f"/{_PARTITION_PREFIX}")
        )
        entries_df = list_tree(self.spark, {table: f"{self.root}/{table}"}, levels)
        return entries_df.filter(is_partition_entry).withColumn(
            "session_id", session_id
        )

    def register(self, table: str, sessions_df: DataFrame) -> None:
        """Add the given sessions' partitions to the catalog in batches, skipping those already registered."""
        if not self._is_declared(table) or sessions_df.isEmpty():
            return
        existing_sessions_df = sessions_df.join(
            self.sessions(table), "session_id", "left_semi"
        ).hint("rebalance")
        for batch in batched(
            existing_sessions_df.toLocalIterator(), _PARTITIONS_PER_STATEMENT
        ):
            escaped_ids = (
                re.sub(
                    r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", row.session_id
                )
                for row in batch
            )
            partition_specs = " ".join(
                f"PARTITION (session_id = '{escaped_id or HIVE_DEFAULT_PARTITION}')"
                for escaped_id in escaped_ids
            )
            self.spark.sql(
                f"ALTER TABLE {self.name_of(table)} ADD IF NOT EXISTS {partition_specs}"
            )

    def put_sessions(self, samples: Mapping[str, DataFrame]) -> None:
        """Append new sessions and register their partitions. An interrupted write never leaves a partial session."""

        def append_sessions(table: str) -> None:
            with Workspace(self.spark) as workspace:
                incoming_sessions_df = workspace.materialize(
                    samples[table].select("session_id").distinct()
                )
                if conflict := incoming_sessions_df.join(
                    self.sessions(table), "session_id", "left_semi"
                ).first():
                    raise SessionExistsError(
                        f"{table} already holds {conflict.session_id}"
                    )
                add_partitions(samples[table], "session_id", f"{self.root}/{table}")
                self.register(table, incoming_sessions_df)

        run_concurrently(self.spark, append_sessions, samples)

    def _session_ranges(self, table: str) -> Iterator[Column]:
        """Yield disjoint range predicates covering all session IDs, each matching a bounded number of stored sessions."""
        session_id, bounds = col("session_id"), []
        with Workspace(self.spark) as workspace:
            sessions_df, session_count = workspace.counted(self.sessions(table))
            if session_count > PARTITIONS_PER_SCAN:
                numbered_df = with_row_number(sessions_df, ["session_id"], "place")
                bounds_df = numbered_df.filter(
                    (col("place") % PARTITIONS_PER_SCAN == 0)
                    & (col("place") < session_count)
                )
                bounds = sorted(row.session_id for row in bounds_df.collect())
        for low, high in pairwise([None, *bounds, None]):
            within_upper_bound = lit(True) if high is None else session_id <= high
            yield (
                within_upper_bound | session_id.isNull()
                if low is None
                else within_upper_bound & (session_id > low)
            )

    def describe(self) -> DataFrame:
        """Return the data column count, partition count and row count for each sample table in the catalog."""
        catalog_tables_df = self.spark.sql(f"SHOW TABLES IN {self.namespace}").filter(
            "NOT isTemporary"
        )
        tables = {
            table: self.spark.table(self.name_of(table)) for table in SAMPLE_SCHEMAS
        }
        column_counts_df = create_local_df(
            self.spark,
            [(table, len(df.columns) - 1) for table, df in tables.items()],
            "table_name string, data_columns int",
        )

        def count_rows_by_session(table: str) -> DataFrame:
            range_dfs = (
                tables[table].filter(predicate)
                for predicate in self._session_ranges(table)
            )
            return union_all(
                materialize(range_df.groupBy("session_id").count())
                for range_df in range_dfs
            )

        table_stats_df = (
            union_tagged(
                run_concurrently(self.spark, count_rows_by_session, tables),
                "table_name",
            )
            .groupBy("table_name")
            .agg(count("*").alias("partition_count"), F.sum("count").alias("row_count"))
        )
        return (
            column_counts_df.join(
                catalog_tables_df, col("table_name") == col("tableName"), "left_semi"
            )
            .join(table_stats_df, "table_name", "left")
            .fillna(0)
        )
