"""Define the session, camera and tracker tables and build their rows from metadata files."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    inline,
    inline_outer,
    max_by,
    size,
    struct,
    unix_micros,
    when,
)

from riglake.catalog.documents import (
    CAMERA,
    DEVICE_SOURCE_KEYS,
    SESSION_SOURCE_KEYS,
    TRACKER,
    DeviceKind,
    accepted,
    explode_devices,
    parse_files,
    session_columns,
    slots,
)
from riglake.functions.convert import to_label
from riglake.operators.rows import first_per_key, join_large, union_tagged
from riglake.sinks.store import Snapshot, Table

SESSION_KEY = ["layer", "session_id"]
_SLOT_KEY = [*SESSION_KEY, "device_kind", "slot"]

# Each pivoted layer adds an aggregate to the query plan. Above this limit, group by layer instead.
MAX_PIVOTED_LAYERS = 16

SESSIONS = Table(
    "catalog_sessions",
    "layer string, session_id string, source_path string, scenario string, start_time timestamp, "
    "end_time timestamp, trigger_time timestamp, duration_seconds double, failed boolean, video_width int, "
    "video_height int, video_fps double, synced_at timestamp, metadata_json string",
    key=(*SESSION_KEY,),
)
CAMERAS = Table(
    "catalog_cameras",
    "layer string, session_id string, camera_key string, name string, position string, serial string, "
    "synced_at timestamp",
    key=(*SESSION_KEY, CAMERA.key),
)
TRACKERS = Table(
    "catalog_trackers",
    "layer string, session_id string, tracker_key string, serial string, model string, synced_at timestamp",
    key=(*SESSION_KEY, TRACKER.key),
)
CATALOG_TABLES = (SESSIONS, CAMERAS, TRACKERS)
_DEVICE_KINDS = {CAMERAS: CAMERA, TRACKERS: TRACKER}
_DEVICE_COUNT_COLUMNS = {CAMERA: "cameras_count", TRACKER: "trackers_count"}

# Files that were rejected on their last read, and folders that could not be listed.
QUARANTINE = Table(
    "metadata_quarantine",
    "file_path string, layer string, mtime double, scanned_at timestamp, reason string",
    key=("file_path",),
    precedence=("-scanned_at",),
)


def with_source_file_ordering(table: Table) -> Table:
    """Return the table with source file columns, so the latest file takes precedence regardless of arrival order."""
    return replace(
        table,
        schema=f"{table.schema}, mtime double, file_path string",
        precedence=("-mtime", "-file_path", "synced_at"),
    )


def build_table_rows(flattened: DataFrame, table: Table) -> DataFrame:
    """Build a table's rows from the output of ``flatten_files``, using the :func:`with_source_file_ordering` schema."""
    rows = accepted(flattened)
    if table in _DEVICE_KINDS:
        rows = rows.select("*", inline(_DEVICE_KINDS[table].plural))
    return _deduplicate_by_latest_file(rows, table.key).select(
        *with_source_file_ordering(table).columns
    )


def with_slot_counts(
    sessions: DataFrame,
    slot_rows: DataFrame,
    key: list[str],
    count_columns: Mapping[DeviceKind, str],
) -> DataFrame:
    """Add slot counts per device kind. Aggregating before the join avoids fan-out between cameras and trackers."""
    counts = slot_rows.groupBy(*key).agg(
        *(
            count_if(col("device_kind") == kind.name).alias(name)
            for kind, name in count_columns.items()
        )
    )
    return join_large(sessions, counts, key, "left").fillna(
        0, list(count_columns.values())
    )


class Catalog(ABC):
    """Source-independent interface to the session, camera and tracker tables."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read one of the three catalog tables."""

    @cached_property
    def sessions(self) -> DataFrame:
        return self.read(SESSIONS)

    @cached_property
    def copies(self) -> DataFrame:
        """The ``(layer, session_id)`` keys of ``sessions``."""
        return self.sessions.select(*SESSION_KEY)

    @cached_property
    def devices(self) -> DataFrame:
        """The union of cameras and trackers, with columns device_kind, layer, session_id, slot and serial."""
        devices_by_kind = {
            kind.name: self.read(table).select(
                *SESSION_KEY, col(kind.key).alias("slot"), "serial"
            )
            for table, kind in _DEVICE_KINDS.items()
        }
        return union_tagged(devices_by_kind, "device_kind")

    @cached_property
    def slots(self) -> DataFrame:
        """``devices`` without the ``serial`` column."""
        return self.devices.drop("serial")

    @cached_property
    def counted_sessions(self) -> DataFrame:
        """``sessions`` with camera and tracker counts."""
        return with_slot_counts(
            self.sessions, self.slots, SESSION_KEY, _DEVICE_COUNT_COLUMNS
        )


class StoredCatalog(Catalog):
    """A catalog backed by a store snapshot."""

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot

    def read(self, table: Table) -> DataFrame:
        return self._snapshot.read(table)


class ScannedCatalog(Catalog):
    """A catalog derived from the files of any number of scans. Each table parses only the JSON keys it needs."""

    def __init__(self, files: DataFrame):
        self._files = files

    def read_with_origin(self, table: Table) -> DataFrame:
        """Read a table with the source file columns added by :func:`with_source_file_ordering`.

        Each device comes from the latest file that lists it, so it is retained even if a newer file omits it.
        """
        if table == SESSIONS:
            rows = accepted(parse_files(self._files, *SESSION_SOURCE_KEYS))
            typed_columns = session_columns()
        else:
            rows = explode_devices(self._files, _DEVICE_KINDS[table])
            typed_columns = _DEVICE_KINDS[table].typed_columns
        return (
            _deduplicate_by_latest_file(rows, table.key)
            .withColumns(typed_columns)
            .select(*with_source_file_ordering(table).columns)
        )

    def read(self, table: Table) -> DataFrame:
        return self.read_with_origin(table).select(*table.columns)

    @cached_property
    def copies(self) -> DataFrame:
        """The session keys. File precedence does not affect them, so ``distinct`` is sufficient."""
        return accepted(parse_files(self._files)).select(*SESSION_KEY).distinct()

    @cached_property
    def slots(self) -> DataFrame:
        """The distinct slots. A session's files usually list the same ones, so arrays are deduplicated before exploding."""
        slot_arrays = (
            parse_files(self._files, *DEVICE_SOURCE_KEYS)
            .select(*SESSION_KEY, slots().alias("slots"))
            .distinct()
        )
        return (
            _explode_slots(slot_arrays.repartition(*SESSION_KEY), col("slots"))
            .select(*_SLOT_KEY)
            .distinct()
        )

    @cached_property
    def devices(self) -> DataFrame:
        slot_rows = _explode_slots(
            parse_files(self._files, *DEVICE_SOURCE_KEYS), slots("serial")
        )
        return _deduplicate_by_latest_file(slot_rows, _SLOT_KEY).select(
            *_SLOT_KEY, to_label(col("serial")).alias("serial")
        )

    @cached_property
    def counted_sessions(self) -> DataFrame:
        """Sessions with device counts, computed with one parse and one shuffle.

        Each key keeps its latest file and the few distinct slot lists across all its files. Layer names are
        collected eagerly, reading only the ``layer`` column.
        """

        def get_slot_keys(kind: DeviceKind) -> Column:
            return F.filter("slots", lambda slot: slot["device_kind"] == kind.name)[
                "slot"
            ].alias(kind.plural)

        def count_distinct_slots(kind: DeviceKind) -> Column:
            return size(array_distinct(flatten(f"lists.{kind.plural}"))).cast("bigint")

        layers = [
            layer
            for (layer,) in self._files.select("layer")
            .distinct()
            .head(MAX_PIVOTED_LAYERS + 1)
        ]
        files = (
            accepted(
                parse_files(self._files, *SESSION_SOURCE_KEYS, *DEVICE_SOURCE_KEYS)
            )
            .withColumns(
                {
                    "slots": slots(),
                    "document": struct(
                        *(f"document.{key}" for key in SESSION_SOURCE_KEYS)
                    ),
                }
            )
            .withColumn(
                "slots", struct("layer", *map(get_slot_keys, _DEVICE_COUNT_COLUMNS))
            )
        )
        counts = {
            name: count_distinct_slots(kind)
            for kind, name in _DEVICE_COUNT_COLUMNS.items()
        }
        return (
            _aggregate_session_files(files, layers)
            .select(*SESSION_KEY, "file.*", "lists")
            .withColumns(session_columns() | counts)
            .select(*SESSIONS.columns, *counts)
        )


def _aggregate_session_files(
    files: DataFrame, layers: Sequence[str | None]
) -> DataFrame:
    """Return one row per layer and session, with its latest ``file`` and the distinct slot ``lists`` of all its files.

    When there are few layers, they are pivoted so that ``session_id`` is the only shuffle key and downstream joins and
    rankings by session need no further shuffle. Unlike a repartition, this preserves map-side partial aggregation.
    """
    layer = col("layer")
    file = struct(
        "file_path", "file_text", "document", col("scanned_at").alias("synced_at")
    )
    recency = struct("mtime", "file_path", -unix_micros("scanned_at"))
    slot_lists = collect_set("slots").alias("lists")
    if not 0 < len(layers) <= MAX_PIVOTED_LAYERS:
        return files.groupBy(*SESSION_KEY).agg(
            max_by(file, recency).alias("file"), slot_lists
        )

    layer_filters = {
        f"file_{index}": layer.eqNullSafe(name) for index, name in enumerate(layers)
    }
    return (
        files.groupBy("session_id")
        .agg(
            *(
                max_by(file, when(in_layer, recency)).alias(name)
                for name, in_layer in layer_filters.items()
            ),
            slot_lists,
        )
        .withColumn("layer", explode(array_distinct("lists.layer")))
        .withColumn(
            "file",
            coalesce(
                *(when(in_layer, col(name)) for name, in_layer in layer_filters.items())
            ),
        )
        .withColumn(
            "lists",
            F.filter("lists", lambda slot_list: slot_list["layer"].eqNullSafe(layer)),
        )
    )


def _explode_slots(rows: DataFrame, slot_list: Column) -> DataFrame:
    return rows.select("*", inline_outer(slot_list)).filter(col("slot").isNotNull())


def _deduplicate_by_latest_file(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    sort_order = with_source_file_ordering(SESSIONS).winner_first
    return first_per_key(
        rows.withColumnRenamed("scanned_at", "synced_at"), key, sort_order
    )
