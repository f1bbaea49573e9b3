"""Lake layout with large files, partitioned by capture date and sorted by session and timestamp.

This layout suits large lakes because the file count scales with data volume rather than the number of
sessions. Every change is written as a new batch and committed atomically across all tables, so readers never
see partial writes and nothing is overwritten.
"""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    format_string,
    lit,
)

from riglake.concurrency import run_concurrently
from riglake.functions.names import capture_date
from riglake.lake.base import Lake
from riglake.operators.rows import create_local_df, union_tagged
from riglake.schemas import SAMPLE_SCHEMAS
from riglake.scratch import Workspace
from riglake.sinks.versions import RETAINED_VERSIONS, VersionLog
from riglake.storage import StoragePath

# Spark's placeholder for a null value in a partition folder name.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A date with more partition folders than this is compacted into one, which bounds the manifest size.
MAX_DAY_PARTS = 16

# Partition folders relative to the table root, one per batch and capture date.
PartitionPaths = list[str]


class RowCountError(RuntimeError):
    """Raised when a compacted table's row count does not match its input."""


def _get_partition_date(part: str) -> str:
    return part.rpartition("=")[2]


def _get_batch_folders(manifest: Mapping[str, PartitionPaths]) -> set[str]:
    return {
        f"{table}/{part.partition('/')[0]}"
        for table, parts in manifest.items()
        for part in parts
    }


def _may_contain_sessions(part: str, session_ids: Sequence[str]) -> bool:
    partition_date = _get_partition_date(part)
    return partition_date == _DEFAULT_PARTITION or any(
        partition_date.replace("-", "") in session_id for session_id in session_ids
    )


class DailyLake(Lake):
    """Parquet tables at ``<root>/<table>/batch=<id>/capture_date=<day>/``. Supports one writer at a time.

    The manifest tracks the active partitions, so operations on a few dates never list other dates' folders.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._log = VersionLog(spark, self.root, "lake")

    def exists(self) -> bool:
        return self._log.latest() > 0

    def read(self, table: str, session_ids: Sequence[str] | None = None) -> DataFrame:
        return self.read_with_day(table, session_ids).drop("capture_date")

    def read_with_day(
        self, table: str, session_ids: Sequence[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include the ``capture_date`` partition column (null if the session ID has no date)."""
        parts = self._log.read(self._log.latest()).get(table, [])
        if session_ids is None:
            return self._scan(table, parts).drop("batch")
        pruned_df = self._scan(
            table, [part for part in parts if _may_contain_sessions(part, session_ids)]
        )
        return pruned_df.filter(col("session_id").isin(*session_ids)).drop("batch")

    def sessions(self, table: str) -> DataFrame:
        return self.read(table).select("session_id").distinct()

    def put_sessions(self, samples: Mapping[str, DataFrame]) -> None:
        """Upsert sessions, rewriting only the partitions that contain a replaced session or need compaction."""

        def upsert_table(table: str, existing_parts: PartitionPaths) -> PartitionPaths:
            new_parts = self._write(table, samples[table])
            return self._with_crowded_days_merged(
                table,
                self._without_sessions(table, existing_parts, new_parts) + new_parts,
            )

        self._publish(upsert_table, samples)

    def expire(self, keep: int = RETAINED_VERSIONS) -> None:
        """Delete batches written by this lake that were not in use at any of the last ``keep`` calls to this method."""
        self._log.expire(keep, _get_batch_folders)

    def _with_crowded_days_merged(
        self, table: str, parts: PartitionPaths
    ) -> PartitionPaths:
        counts_by_date = Counter(map(_get_partition_date, parts))
        parts_to_compact = [
            part
            for part in parts
            if counts_by_date[_get_partition_date(part)] > MAX_DAY_PARTS
        ]
        if not parts_to_compact:
            return parts
        return sorted(set(parts) - set(parts_to_compact)) + self._write(
            table, self._scan(table, parts_to_compact)
        )

    def _without_sessions(
        self, table: str, existing_parts: PartitionPaths, new_parts: PartitionPaths
    ) -> PartitionPaths:
        """Rewrite existing partitions as needed to drop the sessions in ``new_parts``, and return the updated paths."""
        affected_dates = set(map(_get_partition_date, new_parts))
        candidate_parts = [
            part
            for part in existing_parts
            if _get_partition_date(part) in affected_dates
        ]
        if not candidate_parts:
            return existing_parts
        partition_date = coalesce(
            col("capture_date").cast("string"), lit(_DEFAULT_PARTITION)
        )
        existing_sessions_df = (
            self._scan(table, candidate_parts)
            .select("session_id", "batch", "capture_date")
            .distinct()
        )
        incoming_sessions_df = (
            self._scan(table, new_parts).select("session_id").distinct()
        )
        with Workspace(self.spark) as workspace:
            # Materialize so Spark knows the result is small and can avoid shuffling samples in the anti join.
            replaced_sessions_df = workspace.materialize(
                existing_sessions_df.join(incoming_sessions_df, "session_id")
            )
            stale_parts_df = replaced_sessions_df.select(
                format_string("batch=%s/capture_date=%s", "batch", partition_date)
            ).distinct()
            stale_parts = {part for (part,) in stale_parts_df.collect()}
            if not stale_parts:
                return existing_parts
            retained_df = self._scan(table, sorted(stale_parts)).join(
                replaced_sessions_df, "session_id", "left_anti"
            )
            return [
                part for part in existing_parts if part not in stale_parts
            ] + self._write(table, retained_df)

    def compact(self, samples: Mapping[str, DataFrame]) -> None:
        """Replace entire tables with the given rows after validating row counts. The rows may come from this lake."""

        def rewrite_table(
            table: str, _existing_parts: PartitionPaths
        ) -> PartitionPaths:
            parts = self._write(table, samples[table])
            expected_count = samples[table].count()
            written_count = self._scan(table, parts).count()
            if written_count != expected_count:
                raise RowCountError(
                    f"{table}: wrote {written_count} of {expected_count} rows"
                )
            return parts

        self._publish(rewrite_table, samples)

    def daily_inventory(self) -> DataFrame:
        """Return the session count, row count and timestamp range for each table and capture date."""
        timestamps_by_table = {
            table: self.read_with_day(table).select(
                "capture_date", "session_id", "timestamp_ns"
            )
            for table in SAMPLE_SCHEMAS
        }
        return (
            union_tagged(timestamps_by_table, "table_name")
            .groupBy("table_name", "capture_date")
            .agg(
                count_distinct("session_id").alias("sessions"),
                count("*").alias("row_count"),
                F.min("timestamp_ns").alias("first_ns"),
                F.max("timestamp_ns").alias("last_ns"),
            )
        )

    def _publish(
        self,
        update_table: Callable[[str, PartitionPaths], PartitionPaths],
        tables: Collection[str],
    ) -> None:
        version = self._log.latest()
        manifest = self._log.read(version)
        manifest_updates = run_concurrently(
            self.spark,
            lambda table: update_table(table, manifest.get(table, [])),
            tables,
        )
        self._log.append(version + 1, manifest | manifest_updates)

    def _write(self, table: str, df: DataFrame) -> PartitionPaths:
        """Write a batch. Rebalancing splits skewed dates across tasks, and sorting lets readers skip row groups."""
        batch = self._log.new_folder(table, "batch=days").removeprefix(f"{table}/")
        folder = StoragePath(self.spark, f"{self.root}/{table}/{batch}")
        (
            df.select(
                *SAMPLE_SCHEMAS[table].names,
                capture_date(col("session_id")).alias("capture_date"),
            )
            .hint("rebalance", "capture_date")
            .sortWithinPartitions("capture_date", "session_id", "timestamp_ns")
            .write.parquet(folder.uri, partitionBy="capture_date")
        )
        return [
            f"{batch}/{name}"
            for name in folder.names()
            if name.startswith("capture_date=")
        ]

    def _scan(self, table: str, parts: PartitionPaths) -> DataFrame:
        schema = f"{SAMPLE_SCHEMAS[table].toDDL()}, batch string, capture_date date"
        if not parts:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        return reader.parquet(*(f"{self.root}/{table}/{part}" for part in parts))
