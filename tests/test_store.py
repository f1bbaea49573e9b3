"""Tests for store upserts, snapshots and publishing."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from riglake.operators.rows import create_local_df
from riglake.sinks import store as store_module
from riglake.sinks.store import DELETED_COLUMN, ConcurrentWriteError, Store, Table
from riglake.sinks.versions import VersionLog
from tests.support import physical_plan, collect_tuples

LATEST_TABLE = Table("latest", "key string, value int", key=("key",))
GREATEST_TABLE = replace(LATEST_TABLE, name="greatest", precedence=("-value",))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def make_key_value_df(spark, **values):
    return create_local_df(spark, values.items(), LATEST_TABLE.schema)


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(LATEST_TABLE).dtypes == [("key", "string"), ("value", "int")]
    assert store.read(LATEST_TABLE).isEmpty()


@pytest.mark.parametrize("large_base_bytes", [1, 10**9])
def test_upserts_and_deletes_match_reference_dict(
    spark, store, monkeypatch, large_base_bytes
):
    monkeypatch.setattr(store_module, "MAX_BATCHES", 3)
    monkeypatch.setattr(store_module, "LARGE_BASE_BYTES", large_base_bytes)
    rng = random.Random(5)
    keys = [None, *(f"k{i}" for i in range(2000))]
    expected_latest, expected_greatest = {}, {}
    for changed_keys in [keys, *(rng.sample(keys[:12], 6) for _ in range(7))]:
        changes = [
            (key, rng.randrange(100), rng.random() < 0.3) for key in changed_keys
        ]
        for key, value, is_deleted in changes:
            expected_latest[key], expected_greatest[key] = value, max(
                value, expected_greatest.get(key, 0)
            )
            if is_deleted:
                del expected_latest[key]
        changes_df = create_local_df(
            spark, changes, f"{LATEST_TABLE.schema}, {DELETED_COLUMN} boolean"
        ).coalesce(1)
        store.upsert(
            {LATEST_TABLE: changes_df, GREATEST_TABLE: changes_df.drop(DELETED_COLUMN)}
        )

        for table, expected in (
            (LATEST_TABLE, expected_latest),
            (GREATEST_TABLE, expected_greatest),
        ):
            stored_rows = collect_tuples(store.read(table))
            assert len(stored_rows) == len(expected) and dict(stored_rows) == expected
            assert len(store.snapshot().batches(table)) <= 3


def test_snapshot_is_isolated_from_later_upserts(spark, store):
    store.upsert({LATEST_TABLE: make_key_value_df(spark, a=1)})
    snapshot = store.snapshot()
    store.upsert({LATEST_TABLE: make_key_value_df(spark, a=2, b=3)})
    assert collect_tuples(snapshot.read(LATEST_TABLE)) == [("a", 1)]
    assert collect_tuples(store.read(LATEST_TABLE)) == [("a", 2), ("b", 3)]


@pytest.mark.parametrize("large_base_bytes", [1, 10**9])
def test_batch_shared_by_two_versions_is_scanned_once(
    spark, store, monkeypatch, large_base_bytes
):
    monkeypatch.setattr(store_module, "LARGE_BASE_BYTES", large_base_bytes)
    store.upsert(
        {LATEST_TABLE: make_key_value_df(spark, **{f"k{i}": i for i in range(2000)})}
    )
    previous = store.snapshot()
    store.upsert({LATEST_TABLE: make_key_value_df(spark, k0=-1)})
    plan = physical_plan(store.snapshot().read_beside(previous, LATEST_TABLE))
    assert plan.count(previous.batches(LATEST_TABLE)[0].folder) == 1


@pytest.mark.parametrize(
    "table, large_base_bytes",
    [(LATEST_TABLE, 1), (LATEST_TABLE, 10**9), (GREATEST_TABLE, 10**9)],
)
def test_combined_read_of_two_versions_matches_separate_reads(
    spark, store, monkeypatch, table, large_base_bytes
):
    monkeypatch.setattr(store_module, "MAX_BATCHES", 3)
    monkeypatch.setattr(store_module, "LARGE_BASE_BYTES", large_base_bytes)
    upserts = [
        [
            (key, 5, False)
            for key in (None, "twice", "twice", *(f"k{i}" for i in range(2000)))
        ],
        [(None, 1, False), ("k0", 9, True), ("k1", 1, False), ("new", 1, False)],
        [(None, 7, True), ("k0", 2, False), ("new", None, False), ("twice", 6, False)],
        [],
    ]
    previous, previous_rows = None, []
    for changes in upserts:
        store.upsert(
            {
                table: create_local_df(
                    spark, changes, f"{table.schema}, {DELETED_COLUMN} boolean"
                ).coalesce(1)
            }
        )
        current = store.snapshot()
        combined_rows, current_rows = collect_tuples(
            current.read_beside(previous, table)
        ), collect_tuples(current.read(table))
        assert [
            (key, value) for key, value, is_current, _ in combined_rows if is_current
        ] == current_rows
        assert [
            (key, value) for key, value, _, is_previous in combined_rows if is_previous
        ] == previous_rows
        assert all(
            is_current or is_previous for *_, is_current, is_previous in combined_rows
        )
        previous, previous_rows = current, current_rows


def test_failed_write_publishes_nothing(spark, store):
    store.upsert({LATEST_TABLE: make_key_value_df(spark, a=1)})
    failing_df = spark.range(1).select(
        lit("a").alias("key"), (1 / col("id")).cast("int").alias("value")
    )
    with pytest.raises(PySparkException):
        store.upsert(
            {LATEST_TABLE: make_key_value_df(spark, a=2), GREATEST_TABLE: failing_df}
        )
    assert collect_tuples(store.read(LATEST_TABLE)) == [("a", 1)]
    assert store.snapshot().version == 1


def test_concurrent_writes_conflict_only_on_same_table(spark, store):
    stale_snapshot = store.snapshot()
    store.upsert({LATEST_TABLE: make_key_value_df(spark, a=1)})
    with pytest.raises(ConcurrentWriteError):
        store.publish(stale_snapshot, {LATEST_TABLE: []})
    store.publish(stale_snapshot, {GREATEST_TABLE: []})
    assert collect_tuples(store.read(LATEST_TABLE)) == [("a", 1)]


def test_upsert_rejects_changed_table_definition(spark, store):
    store.upsert({LATEST_TABLE: make_key_value_df(spark, a=1)})
    with pytest.raises(ValueError, match="another definition"):
        store.upsert(
            {
                replace(LATEST_TABLE, precedence=("value",)): make_key_value_df(
                    spark, a=2
                )
            }
        )


def test_version_log_finds_latest_version_and_rejects_overwrite(spark, tmp_path):
    for version in range(1, 12):
        assert VersionLog(spark, str(tmp_path), "test").latest() == version - 1
        VersionLog(spark, str(tmp_path), "test").append(version, {"version": version})
    log = VersionLog(spark, str(tmp_path), "test")
    with pytest.raises(FileExistsError):
        log.append(11, {})
    assert log.read(log.latest()) == {"version": 11}
    assert VersionLog(spark, str(tmp_path), "other").latest() == 0


def test_expire_retains_recent_snapshots_and_those_from_earlier_runs(
    spark, store, tmp_path
):
    Store(spark, str(tmp_path)).upsert({LATEST_TABLE: make_key_value_df(spark, a=0)})
    snapshots = [store.snapshot()]
    for value in range(1, 5):
        store.upsert(
            {LATEST_TABLE: make_key_value_df(spark, a=value)}, reloaded=[LATEST_TABLE]
        )
        store.expire(keep=2)
        snapshots.append(store.snapshot())
    assert [collect_tuples(snapshots[i].read(LATEST_TABLE)) for i in (0, 3, 4)] == [
        [("a", 0)],
        [("a", 3)],
        [("a", 4)],
    ]
    assert (
        len(list(tmp_path.glob("latest/*"))) == len(list(tmp_path.rglob("*.json"))) == 3
    )
    assert Store(spark, str(tmp_path)).snapshot().version == 5
