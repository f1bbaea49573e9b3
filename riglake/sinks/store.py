"""Keyed Parquet tables with merge-on-read upserts.

An upsert appends its rows as a new batch and reads deduplicate by key, so a sync cycle writes only
the changes rather than the whole table. Batches are compacted as they accumulate.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    isnull,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from riglake.concurrency import run_concurrently
from riglake.operators.rows import (
    first_per_key,
    create_local_df,
    null_safe_semi_join,
    null_safe_anti_join,
    with_lookup_column,
)
from riglake.session import configure
from riglake.sinks.versions import RETAINED_VERSIONS, VersionLog
from riglake.storage import StoragePath

# Tombstone flag: upserting a row with this column set to true deletes its key.
DELETED_COLUMN = "_deleted"
_BATCH_NO_COLUMN = "_batch_no"
_REPLACED_IN_COLUMN = "_replaced_in"

MAX_BATCHES = 8
# The base (oldest) batch is not shuffled or rewritten while it is at least this size and as large as the rest combined.
LARGE_BASE_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Table:
    """Definition of a stored table with one row per key.

    ``precedence`` lists the sort columns used to deduplicate a key: the lowest value is kept, or the highest
    if the name is prefixed with ``-``. Ties go to the latest upsert. A ``clustered`` table co-locates rows
    by its first key column, so filters on that column read few files.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    precedence: tuple[str, ...] = ()
    clustered: bool = field(default=False, compare=False)

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def winner_first(self) -> list[Column]:
        return [
            desc(name[1:]) if name.startswith("-") else asc(name)
            for name in self.precedence
        ]

    def winners(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the highest-precedence row."""
        return first_per_key(rows, self.key, self.winner_first).select(*self.columns)

    def replacing(self, stale_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return a change set that upserts ``new_df`` and deletes the keys found only in ``stale_df``."""
        tombstones = stale_df.select(*self.key, lit(True).alias(DELETED_COLUMN))
        return self.netted(
            new_df.withColumn(DELETED_COLUMN, lit(False)).unionByName(
                tombstones, allowMissingColumns=True
            )
        )

    def netted(self, changes: DataFrame) -> DataFrame:
        """Deduplicate a change set by key, preferring new rows over tombstones."""
        return first_per_key(changes, self.key, [DELETED_COLUMN])


@dataclass(frozen=True)
class Batch:
    """One of a table's data folders, with one row per key."""

    folder: str
    number: int
    size: int


class ConcurrentWriteError(RuntimeError):
    """Another job modified a table between this job's read and its commit."""


class Snapshot:
    """All tables in a store as of one version, isolated from later upserts."""

    def __init__(self, version_log: VersionLog, version: int):
        self.version = version
        self.manifest = version_log.read(version)
        self._log = version_log

    def batches(self, table: Table) -> list[Batch]:
        return [
            Batch(**batch)
            for batch in self.manifest.get(table.name, {}).get("batches", [])
        ]

    def stored_as(self, table: Table) -> Table:
        """Return the definition the table was written with, which may include extra precedence columns."""
        return self._definition(table.name) if table.name in self.manifest else table

    def _definition(self, name: str) -> Table:
        entry = self.manifest[name]
        return Table(
            name, entry["schema"], tuple(entry["key"]), tuple(entry["precedence"])
        )

    def read(self, table: Table) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table was never written."""
        batches = self.batches(table)
        if not batches:
            return create_local_df(self._log.spark, [], table.schema)
        return (
            self._merge(self.stored_as(table), batches)
            .filter(~col(DELETED_COLUMN))
            .select(*table.columns)
        )

    def read_beside(self, previous: "Snapshot | None", table: Table) -> DataFrame:
        """Return rows from this snapshot and a previous one, flagged ``is_current``, ``is_previous`` or both.

        If the table has no precedence columns and was not compacted in between, each file is read once for both.
        """
        batches = self.batches(table)
        previous_batches = previous.batches(table) if previous else []
        if not previous_batches or previous_batches == batches:
            return _with_state_flags(self.read(table), True, bool(previous_batches))
        if self.stored_as(table).precedence or not _is_append_only(
            batches, previous_batches
        ):
            return _with_state_flags(self.read(table), True, False).unionByName(
                _with_state_flags(previous.read(table), False, True)
            )
        previous_batch_no = previous.last_batch(table)
        is_current = isnull(_REPLACED_IN_COLUMN)
        is_previous = col(_BATCH_NO_COLUMN) <= previous_batch_no
        if len(previous_batches) > 1:
            is_previous &= is_current | (col(_REPLACED_IN_COLUMN) > previous_batch_no)
        rows = self._history(self.stored_as(table), batches).filter(
            ~col(DELETED_COLUMN) & (is_current | is_previous)
        )
        return _with_state_flags(rows, is_current, is_previous).select(
            *table.columns, "is_current", "is_previous"
        )

    def last_batch(self, table: Table) -> int:
        """Return the table's latest batch number, which increases with each upsert."""
        return max((batch.number for batch in self.batches(table)), default=0)

    def changed_keys(self, table: Table, since_batch: int) -> DataFrame:
        """Return keys upserted since an earlier :meth:`last_batch`, without a shuffle. May contain duplicates."""
        batches = [batch for batch in self.batches(table) if batch.number > since_batch]
        if not batches:
            return create_local_df(self._log.spark, [], table.schema).select(*table.key)
        return (
            self.scan(table, batches)
            .filter(col(_BATCH_NO_COLUMN) > since_batch)
            .select(*table.key)
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Read every table in the manifest, keyed by name."""
        return {name: self.read(self._definition(name)) for name in self.manifest}

    def scan(self, table: Table, batches: Sequence[Batch]) -> DataFrame:
        reader = self._log.spark.read.schema(
            f"{table.schema}, {DELETED_COLUMN} boolean, {_BATCH_NO_COLUMN} bigint"
        )
        return reader.parquet(*(self._log.locate(batch.folder) for batch in batches))

    def _merge(self, table: Table, batches: Sequence[Batch]) -> DataFrame:
        if len(batches) == 1:
            return self.scan(table, batches)
        if not _has_large_base(batches):
            return _deduplicate(table, self.scan(table, batches))
        base = self.scan(table, batches[:1])
        deltas = self.scan(table, batches[1:])
        candidates = (
            deltas.unionByName(null_safe_semi_join(base, deltas, table.key))
            if table.precedence
            else deltas
        )
        return null_safe_anti_join(base, deltas, table.key).unionByName(
            _deduplicate(table, candidates)
        )

    def _history(self, table: Table, batches: Sequence[Batch]) -> DataFrame:
        """Return every stored row with the batch number of its key's next upsert, or null if there is none."""
        next_batch_no = lead(_BATCH_NO_COLUMN).over(
            Window.partitionBy(*table.key).orderBy(_BATCH_NO_COLUMN)
        )
        if not _has_large_base(batches):
            return self.scan(table, batches).withColumn(
                _REPLACED_IN_COLUMN, next_batch_no
            )
        base = self.scan(table, batches[:1])
        deltas = self.scan(table, batches[1:])
        first_upserts = deltas.groupBy(*table.key).agg(
            F.min(_BATCH_NO_COLUMN).alias(_REPLACED_IN_COLUMN)
        )
        base = with_lookup_column(base, first_upserts, table.key, _REPLACED_IN_COLUMN)
        return base.unionByName(deltas.withColumn(_REPLACED_IN_COLUMN, next_batch_no))


def _with_state_flags(
    rows: DataFrame, is_current: Column | bool, is_previous: Column | bool
) -> DataFrame:
    return rows.withColumns(
        {"is_current": lit(is_current), "is_previous": lit(is_previous)}
    )


def _deduplicate(table: Table, rows: DataFrame) -> DataFrame:
    return first_per_key(rows, table.key, [*table.winner_first, desc(_BATCH_NO_COLUMN)])


def _deduplicate_reloaded(table: Table, rows: DataFrame) -> DataFrame:
    """Like :func:`_deduplicate`, but treat a row as unchanged if only its precedence columns differ."""
    window = Window.partitionBy(*table.key).orderBy(
        *table.winner_first, desc(_BATCH_NO_COLUMN)
    )
    precedence_columns = {name.removeprefix("-") for name in table.precedence}
    content = struct(
        DELETED_COLUMN,
        *(name for name in table.columns if name not in precedence_columns),
    )
    unchanged_since = when(
        content == lead(content).over(window), lead(_BATCH_NO_COLUMN).over(window)
    )
    ranked_df = rows.withColumns(
        {
            _BATCH_NO_COLUMN: least(_BATCH_NO_COLUMN, unchanged_since),
            "_place": row_number().over(window),
        }
    )
    return ranked_df.filter("_place = 1").drop("_place")


def _iter_manifest_folders(manifest: dict) -> Iterator[str]:
    return (
        batch["folder"] for entry in manifest.values() for batch in entry["batches"]
    )


def _has_large_base(batches: Sequence[Batch]) -> bool:
    return batches[0].size >= max(
        LARGE_BASE_BYTES, sum(batch.size for batch in batches[1:])
    )


def _is_append_only(batches: Sequence[Batch], previous: Sequence[Batch]) -> bool:
    """Return whether batches were only appended and the merge strategy is unchanged."""
    return batches[: len(previous)] == previous and _has_large_base(
        batches
    ) == _has_large_base(previous)


def _needs_compaction(batches: Sequence[Batch]) -> bool:
    """Return whether reads are slowed by too many batches, or by large deltas that exceed the base in size."""
    delta_bytes = sum(batch.size for batch in batches[1:])
    return len(batches) >= MAX_BATCHES or (
        delta_bytes >= LARGE_BASE_BYTES and not _has_large_base(batches)
    )


class Store:
    """Keyed tables under one root folder. Each table supports a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self._log = VersionLog(spark, root, "store")

    def snapshot(self) -> Snapshot:
        return Snapshot(self._log, self._log.latest())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def stored_bytes(self, table: Table) -> int:
        """Return the total size of the table's files, including superseded ones."""
        folder = StoragePath(self.spark, self._log.locate(table.name))
        return folder.size() if folder.exists() else 0

    def expire(self, keep: int = RETAINED_VERSIONS) -> None:
        """Delete batches written by this instance that were not live at any of the last ``keep`` ``expire`` calls."""
        self._log.expire(keep, _iter_manifest_folders)

    def upsert(
        self,
        *commits: Mapping[Table, DataFrame],
        reloaded: Collection[Table] = (),
        after: Future | None = None,
    ) -> None:
        """Insert or replace rows, which must be unique by key.

        All files are first written concurrently. The commits are then published in order, each atomically across
        its tables. A ``reloaded`` table has most of its rows rewritten on every load, so it is compacted
        into one batch immediately. If ``after`` is given, nothing is published until that future succeeds.
        """
        before = self.snapshot()
        changes = {table: rows for commit in commits for table, rows in commit.items()}
        table_batches = run_concurrently(
            self.spark,
            lambda table: self._write(before, table, changes[table], table in reloaded),
            changes,
        )
        if after:
            after.result()
        for commit in commits:
            self.publish(before, {table: table_batches[table] for table in commit})

    def _write(
        self, before: Snapshot, table: Table, rows: DataFrame, is_reloaded: bool
    ) -> list[Batch]:
        """Write one batch and return the table's new list of batches."""
        if before.stored_as(table) != table:
            raise ValueError(
                f"{table.name} is stored with another definition: {before.stored_as(table)}"
            )
        batches = before.batches(table)
        batch_no = before.last_batch(table) + 1
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in rows.columns else lit(False)
        )
        rows = rows.select(
            *table.columns,
            is_deleted.alias(DELETED_COLUMN),
            lit(batch_no).cast("bigint").alias(_BATCH_NO_COLUMN),
        )
        if batches and is_reloaded:
            rows = _deduplicate_reloaded(
                table, rows.unionByName(before.scan(table, batches))
            )
            batches = []
        elif _needs_compaction(batches):
            retained = batches[:1] if _has_large_base(batches) else []
            rows = _deduplicate(
                table, rows.unionByName(before.scan(table, batches[len(retained) :]))
            )
            # Keep tombstones while they may still need to mask a retained base row or a late-arriving row.
            rows = (
                rows
                if retained or table.precedence
                else rows.filter(~col(DELETED_COLUMN))
            )
            batches = retained
        if table.clustered:
            rows = rows.hint("rebalance", table.key[0]).sortWithinPartitions(*table.key)
        folder = self._log.new_folder(table.name)
        rows.write.parquet(self._log.locate(folder))
        return [
            *batches,
            Batch(
                folder,
                batch_no,
                StoragePath(self.spark, self._log.locate(folder)).size(),
            ),
        ]

    def publish(
        self, before: Snapshot, table_batches: Mapping[Table, list[Batch]]
    ) -> None:
        """Atomically commit written batches as one new version."""
        while True:
            current = self.snapshot()
            for table in table_batches:
                if current.batches(table) != before.batches(table):
                    raise ConcurrentWriteError(table.name)
            entries = {
                table.name: {**asdict(table), "batches": list(map(asdict, batches))}
                for table, batches in table_batches.items()
            }
            try:
                return self._log.append(current.version + 1, current.manifest | entries)
            except FileExistsError:
                continue
