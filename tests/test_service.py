"""Tests for the sync service. Truncated documents are synthetic."""

import time
from functools import partial
from pathlib import Path

import pytest

from riglake.feeds.staging import STOP_REPORTS
from riglake.plans.cycles import expire_superseded_data
from riglake.plans.inputs import Inputs
from riglake.scratch import get_scratch_root
from riglake.service import SyncService
from riglake.sinks.store import Store
from riglake.sources.feed_exports import read_export
from riglake.sources.layers import recorded_scan, scan_folders
from tests.support import collect_tuples, utc, write_files, write_tables

JULY, AUGUST, SEPTEMBER = (utc(2025, month, 1) for month in (7, 8, 9))


def test_service_logs_failed_cycle_and_resumes_after_restart(spark, tmp_path, caplog):
    session_ids = {JULY: "a", AUGUST: "b", SEPTEMBER: "c"}
    data_dir = write_tables(
        tmp_path / "data",
        layer_files=[
            (f"/gold/{sid}/metadata.json", "gold", ts, 1.0, "{}")
            for ts, sid in session_ids.items()
        ],
        kafka_session_docs=[(sid, ts, "{}") for ts, sid in session_ids.items()],
    )
    inputs = Inputs(spark, data_dir)

    def load_extracts(now):
        if now == JULY:
            raise ConnectionError("the export is not there")
        return inputs.extracts(at=now)

    def make_service():
        store = Store(spark, str(tmp_path / "store"))
        return SyncService(
            store, lambda now: recorded_scan(inputs.layer_files, now), load_extracts
        )

    assert make_service().watch([]) == 0
    assert spark.table("rig_activity_daily").isEmpty()

    assert make_service().watch([JULY, AUGUST]) == 1
    assert "the export is not there" in caplog.text
    assert collect_tuples(spark.table("sessions_full"), "session_id") == [
        ("a",),
        ("b",),
    ]

    assert make_service().watch([SEPTEMBER]) == 0
    assert collect_tuples(
        spark.table("fact_capture_sessions"), "session_id", "synced_at"
    ) == [("b", AUGUST), ("c", SEPTEMBER)]


@pytest.mark.parametrize("fails", [False, True])
def test_feeds_are_written_during_metadata_sync_and_published_on_success(
    spark, tmp_path, monkeypatch, fails
):
    inputs = Inputs(
        spark, write_tables(tmp_path / "data", kafka_session_docs=[("a", JULY, "{}")])
    )
    store = Store(spark, str(tmp_path / "store"))
    observed_states = []

    def is_feed_written():
        return any(tmp_path.glob(f"store/{STOP_REPORTS.table.name}/*/_SUCCESS"))

    def slow_sync(*_args):
        deadline = time.monotonic() + 120
        while not is_feed_written() and time.monotonic() < deadline:
            time.sleep(0.1)
        observed_states.append((is_feed_written(), store.snapshot().version))
        if fails:
            raise ConnectionError("the layer is gone")

    monkeypatch.setattr("riglake.service.sync_metadata", slow_sync)
    service = SyncService(
        store,
        partial(recorded_scan, inputs.layer_files),
        partial(inputs.extracts, (STOP_REPORTS,)),
    )
    assert service.watch([JULY]) == fails
    assert observed_states == [(True, 0)]
    assert store.read(STOP_REPORTS.table).isEmpty() == fails


def test_storage_stops_growing_on_unchanged_input(spark, tmp_path):
    gold_dir = write_files(
        tmp_path / "gold", {"good/metadata.json": "{}", "cut/metadata.json": "{"}
    )
    export_dir = write_files(tmp_path / "export", {"feed.jsonl": '{"_id": "a"}\n{"cut'})
    service = SyncService(
        Store(spark, str(tmp_path / "store")),
        scan=partial(scan_folders, spark, {"gold": gold_dir}),
        extracts=lambda now: {STOP_REPORTS: read_export(spark, export_dir, now)},
        keep_states=2,
    )
    folders = tmp_path / "store", Path(get_scratch_root(spark))
    file_counts, store_sizes, snapshots = [], [], []
    for minute in range(20):
        service.run_cycle(utc(2025, 7, 1, 0, minute))
        file_counts.append([len(list(folder.rglob("*"))) for folder in folders])
        store_sizes.append(sum(file.stat().st_size for file in folders[0].rglob("*")))
        snapshots.append(service.store.snapshot())
    assert file_counts[-1] == file_counts[3] and store_sizes[-1] < 1.02 * store_sizes[3]
    assert collect_tuples(
        snapshots[-2].read(STOP_REPORTS.table), "session_id", "loaded_at"
    ) == [("a", utc(2025, 7, 1, 0, 18))]


def test_storage_report_reads_both_retained_snapshots(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        layer_files=[("/gold/a/metadata.json", "gold", JULY, 1.0, "{}")],
        kafka_session_docs=[("a", JULY, "{}"), ("b", AUGUST, "{}")],
    )
    report = {
        row[:2]: row[2:]
        for row in collect_tuples(expire_superseded_data(spark, data_dir))
    }
    first_idle_ts = utc(2025, 8, 1, 0, 1)
    last_ts = utc(2025, 8, 1, 0, 3)
    assert len(report) == 5 * 7
    assert report[JULY, "stage_kafka_sessions"][:3] == (1, None, JULY)
    assert report[AUGUST, "stage_kafka_sessions"][:3] == (2, 1, AUGUST)
    assert report[last_ts, "stage_kafka_sessions"][:3] == (2, 2, last_ts)
    assert (report[last_ts, "ledger"][:3], report[last_ts, "stage_operators"][:3]) == (
        (1, 1, JULY),
        (0, 0, None),
    )
    assert all(
        report[last_ts, table][3] <= 1.1 * report[first_idle_ts, table][3]
        for _, table in report
    )
