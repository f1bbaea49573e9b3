"""Tests for the metadata sync, its ledger and the catalog reports. Malformed files are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import count

from riglake.catalog.devices import group_sessions_by_shared_devices
from riglake.catalog.documents import parse_files, normalize_documents
from riglake.catalog.layers import compute_folder_totals
from riglake.catalog.ledger import LEDGER, replay_sync_decisions
from riglake.catalog.sync import sync_in_batches, sync_metadata
from riglake.catalog.tables import (
    CAMERAS,
    QUARANTINE,
    SESSIONS,
    TRACKERS,
    ScannedCatalog,
)
from riglake.catalog.views import merge_sessions_across_layers
from riglake.sinks.store import Store
from riglake.sources.layers import recorded_scan, scan_folders
from riglake.sources.tables import cycle_times, read_table
from tests.support import (
    assert_same_rows,
    physical_plan,
    sample_data_dir,
    make_input_df,
    collect_tuples,
    utc,
    write_files,
)

JULY, AUGUST, SEPTEMBER = (utc(2025, month, 1) for month in (7, 8, 9))


def make_catalog(spark, *files):
    """Build a catalog from (path, mtime, document) tuples."""
    rows = [
        (f"{path}/metadata.json", path.split("/")[1], JULY, mtime, json.dumps(doc))
        for path, mtime, doc in files
    ]
    return ScannedCatalog(make_input_df(spark, "layer_files", rows))


def test_quarantine_upsert_scans_parsed_files_once(spark, tmp_path):
    scan_counts = []

    class SpyStore(Store):
        def upsert(self, *steps, **options):
            scan_counts.extend(
                physical_plan(step[QUARANTINE]).count("FileScan")
                for step in steps
                if QUARANTINE in step
            )
            super().upsert(*steps, **options)

    def run_sync(now, *files):
        rows = [
            (f"/gold/{name}/metadata.json", "gold", now, 1.0, text)
            for name, text in files
        ]
        sync_metadata(
            store, recorded_scan(make_input_df(spark, "layer_files", rows), now)
        )
        return [
            (path.split("/")[2], scanned_at)
            for path, scanned_at in collect_tuples(
                store.read(QUARANTINE), "file_path", "scanned_at"
            )
        ]

    store = SpyStore(spark, str(tmp_path))
    run_sync(JULY, ("twice", "{"), ("twice", "{"), ("lost", None))
    assert run_sync(AUGUST, ("twice", "{}"), ("new", "{}"), ("lost", None)) == [
        ("lost", AUGUST)
    ]
    assert run_sync(SEPTEMBER, ("twice", "{}"), ("lost", None)) == [("lost", SEPTEMBER)]
    assert scan_counts == [1, 2, 1]


def test_sync_handles_modified_malformed_and_deleted_files(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    bronze_dir = tmp_path / "bronze"

    def run_sync(now):
        return sync_metadata(
            store, scan_folders(spark, {"bronze": str(bronze_dir)}, now)
        )

    original_json = (
        '{"scenario": "first", "cameras": {"0": {"serial": "A"}, "1": {"serial": "B"}}}'
    )
    write_files(
        bronze_dir,
        {"edited/metadata.json": original_json, "touched/metadata.json": original_json},
        100,
    )
    write_files(bronze_dir, {"mended/metadata.json": "{"}, 100)
    assert run_sync(JULY) == 3
    assert collect_tuples(store.read(QUARANTINE), "file_path", "reason") == [
        ("/bronze/mended/metadata.json", "invalid_json")
    ]
    assert store.read(LEDGER).count() == 2

    updated_json = '{"scenario": "second", "cameras": {"0": {"serial": 7}}}'
    write_files(bronze_dir, {"edited/metadata.json": updated_json}, 98.5)
    write_files(bronze_dir, {"touched/metadata.json": updated_json}, 101)
    write_files(bronze_dir, {"mended/metadata.json": "{}"}, 100)
    assert run_sync(AUGUST) == 2
    assert store.read(QUARANTINE).isEmpty()

    (bronze_dir / "edited/metadata.json").unlink()
    version = store.snapshot().version
    assert run_sync(SEPTEMBER) == 0
    assert store.snapshot().version == version
    assert collect_tuples(
        store.read(SESSIONS), "session_id", "scenario", "synced_at"
    ) == [
        ("edited", "second", AUGUST),
        ("mended", None, AUGUST),
        ("touched", "first", JULY),
    ]
    cameras_df = store.read(CAMERAS).filter("session_id = 'edited'")
    assert collect_tuples(cameras_df, "camera_key", "serial", "synced_at") == [
        ("0", "7", AUGUST),
        ("1", "B", JULY),
    ]


def test_retrying_malformed_file_updates_only_quarantine(spark, tmp_path):
    texts = {"good": "{}", "bad": "{"}
    rows = [
        (f"/gold/{name}/metadata.json", "gold", now, 1.0, texts[name])
        for name in texts
        for now in (JULY, AUGUST)
    ]
    store = Store(spark, str(tmp_path))
    files_df = make_input_df(spark, "layer_files", rows)
    assert [
        sync_metadata(store, recorded_scan(files_df, now)) for now in (JULY, AUGUST)
    ] == [2, 1]
    assert collect_tuples(store.read(QUARANTINE), "scanned_at") == [(AUGUST,)]
    assert all(
        len(store.snapshot().batches(table)) == 1
        for table in (SESSIONS, CAMERAS, TRACKERS, LEDGER)
    )


def test_sync_parses_each_file_once(spark, tmp_path, monkeypatch):
    written_dfs = []
    write_property = type(spark.range(0)).write
    monkeypatch.setattr(
        type(spark.range(0)),
        "write",
        property(lambda df: written_dfs.append(df) or write_property.fget(df)),
    )
    files_df = make_input_df(
        spark, "layer_files", [("/gold/s/metadata.json", "gold", JULY, 1.0, "{}")]
    ).repartition(2)
    sync_metadata(Store(spark, str(tmp_path)), recorded_scan(files_df, JULY))
    assert sum(physical_plan(df).count("from_json(") for df in written_dfs) == 1


def test_interrupted_sync_keeps_committed_batches_and_resumes_to_latest_file(
    spark, tmp_path
):
    for age, name in enumerate("abc"):
        write_files(
            tmp_path / "gold",
            {
                f"{name}/metadata.json": json.dumps(
                    {"session_id": "s", "scenario": name}
                )
            },
            9 - age,
        )
    store = Store(spark, str(tmp_path / "store"))
    scan = scan_folders(spark, {"gold": str(tmp_path / "gold")}, JULY)
    assert next(sync_in_batches(store, scan, lambda _backlog: 2)) == (2, 2)
    assert collect_tuples(store.read(SESSIONS), "scenario") == [("b",)]
    assert (
        sync_metadata(Store(spark, str(tmp_path / "store")), scan, portion_files=2) == 1
    )
    assert collect_tuples(store.read(SESSIONS), "scenario") == [("a",)]


def test_duplicate_json_keys_are_resolved_before_replacing_non_finite_numbers(spark):
    texts = {
        "a": '{"a":NaN,"a":1}',
        "b": '{"a": [1e999, -1.5E+400, 1e308, 0.001e310, "1e999,"]}',
    }
    files_df = make_input_df(
        spark,
        "layer_files",
        [
            (f"/gold/{name}/metadata.json", "gold", JULY, 1.0, texts[name])
            for name in texts
        ],
    )
    expected = [
        ("a", '{"a":1}', 0),
        ("b", '{"a": [null, null, 1e308, 0.001e310, "1e999,"]}', 2),
    ]
    assert (
        collect_tuples(
            normalize_documents(parse_files(files_df)),
            "session_id",
            "metadata_json",
            "replaced_numbers",
        )
        == expected
    )
    assert collect_tuples(
        ScannedCatalog(files_df).sessions, "session_id", "metadata_json"
    ) == [row[:2] for row in expected]


class SimulatedCrash(Exception):
    pass


class CrashingStore(Store):
    """A store that simulates a process crash after publishing a given number of versions."""

    def __init__(self, spark, root, versions_before_crash):
        super().__init__(spark, root)
        self.versions_left = versions_before_crash

    def publish(self, base_snapshot, written_batches):
        if not self.versions_left:
            raise SimulatedCrash
        self.versions_left -= 1
        super().publish(base_snapshot, written_batches)


def test_sync_recovers_from_crash_between_any_two_writes(spark, tmp_path):
    files_df = read_table(spark, sample_data_dir("sf0.001"), "layer_files")
    baseline_store = Store(spark, str(tmp_path / "unbroken"))
    root = str(tmp_path / "stopped")
    for versions_before_crash, scanned_at in enumerate(
        cycle_times([files_df.select("scanned_at")])
    ):
        scan = recorded_scan(files_df, scanned_at)
        pending_count = sync_metadata(baseline_store, scan)
        with pytest.raises(SimulatedCrash):
            sync_metadata(CrashingStore(spark, root, versions_before_crash), scan)
        assert sync_metadata(Store(spark, root), scan) == pending_count
    for table in (SESSIONS, CAMERAS, TRACKERS, LEDGER, QUARANTINE):
        assert_same_rows(
            collect_tuples(Store(spark, root).read(table)),
            collect_tuples(baseline_store.read(table)),
        )


def test_replayed_decisions_match_reference_ledger(spark):
    rng = random.Random(11)
    mtimes = dict.fromkeys((f"/inbox/{i}/metadata.json" for i in range(12)), 3.0)
    ledger, rows, expected = {}, [], []
    for scan_index in range(120):
        for path in rng.sample(sorted(mtimes), 10):
            mtimes[path] += rng.choice([0, 0, 0.25, 0.75, 1, -1, -0.5, 1.25, -2, 2.25])
            mtime = rng.choice([mtimes[path]] * 20 + [None])
            is_valid = rng.random() < 0.8
            ledger_mtime = ledger.get(path)
            now = utc(2025, 1, 1, scan_index // 60, scan_index % 60)
            decision = (
                "new"
                if ledger_mtime is None
                else "changed" if abs((mtime or 0) - ledger_mtime) > 1 else "skipped"
            )
            if loaded := is_valid and decision != "skipped":
                ledger[path] = mtime or 0
            rows.append((path, "inbox", now, mtime, "{}" if is_valid else "[]"))
            expected.append((now, path, ledger_mtime, decision, loaded))
    decisions_df = replay_sync_decisions(
        parse_files(make_input_df(spark, "layer_files", rows))
    )
    assert collect_tuples(
        decisions_df, "scanned_at", "file_path", "ledger_mtime", "decision", "loaded"
    ) == sorted(expected)


def test_invalid_device_entry_does_not_affect_other_entries(spark):
    trackers = {
        "1": {"serial": True, "model": "M"},
        "2": None,
        "3": "unplugged",
        "4": [],
        "a.b": {},
    }
    catalog = make_catalog(
        spark, ("/gold/s", 1, {"trackers": trackers, "cameras": [{"serial": "A"}]})
    )
    assert collect_tuples(catalog.read(TRACKERS), "tracker_key", "serial", "model") == [
        ("1", None, "M"),
        ("a.b", None, None),
    ]
    assert catalog.read(CAMERAS).isEmpty()
    assert collect_tuples(catalog.slots, "device_kind", "slot") == [
        ("tracker", "1"),
        ("tracker", "a.b"),
    ]


def test_merge_prefers_most_downstream_layer_and_ranks_unknown_layers_last(spark):
    catalog = make_catalog(
        spark,
        ("/inbox/a", 1, {"video_config": {"fps": 28.5}, "cameras": {"0": {}}}),
        ("/archive/a", 9, {"cameras": {"0": {}, "1": {}}}),
        ("/vault/b", 9, {}),
        ("/archive/b", 1, {"video_config": {"fps": float("nan")}}),
    )
    sessions_df = merge_sessions_across_layers(catalog)
    assert collect_tuples(
        sessions_df, "session_id", "layer", "video_fps", "camera_count"
    ) == [
        ("a", "inbox", 29, 2),
        ("b", "archive", None, 0),
    ]


def test_sessions_are_grouped_transitively_by_shared_devices_of_same_kind(spark):
    def make_metadata(kind, *serials):
        return {
            kind: {str(slot): {"serial": serial} for slot, serial in enumerate(serials)}
        }

    chain = [
        (f"/gold/s{i:02}", 1, make_metadata("cameras", i * 7 % 41, (i + 1) * 7 % 41))
        for i in range(30)
    ]
    without_serials = [
        (f"/gold/{name}", 1, make_metadata("cameras", "")) for name in "uv"
    ]
    groups_df = group_sessions_by_shared_devices(
        make_catalog(
            spark,
            *chain,
            ("/gold/t", 1, make_metadata("trackers", 7)),
            *without_serials,
        )
    )
    assert collect_tuples(
        groups_df.groupBy("group_id", "group_sessions", "group_devices").agg(count("*"))
    ) == [
        ("s00", 30, 31, 30),
        ("t", 1, 1, 1),
        ("u", 1, 0, 1),
        ("v", 1, 0, 1),
    ]


def test_folder_totals_do_not_normalize_paths(spark):
    files = [
        (path, "gold", JULY, None)
        for path in ("/gold/a//metadata.json", "/gold/x", "/loose", "bare")
    ]
    totals_df = compute_folder_totals(make_input_df(spark, "layer_files", files))
    assert collect_tuples(totals_df.drop("scanned_at")) == [
        ("/gold", 0, 1, 2, 1, 0.0),
        ("/gold/a", 1, 0, 1, 1, 0.0),
        ("/gold/a/", 2, 1, 1, 1, 0.0),
    ]
