"""Tests for reading folders and files from disk. Malformed files are synthetic."""

import os
from datetime import date

import pytest

from riglake.catalog.documents import parse_files
from riglake.catalog.sync import SCAN_ERRORS, sync_metadata
from riglake.feeds.staging import SESSION_STATS
from riglake.lake.by_day import DailyLake
from riglake.lake.landing import land_new_sessions
from riglake.lake.upload_reports import describe_folders
from riglake.metadata.listing import build_folder_rows
from riglake.recording import record_scan
from riglake.session import get_task_slots
from riglake.sinks.store import Store
from riglake.sources.feed_exports import read_export
from riglake.sources.layers import scan_folders
from riglake.sources.uploads import UploadFolders
from tests.support import assert_same_rows, collect_tuples, utc, write_files

NOW = utc(2025, 7, 1)
SESSION = "session_20250101_000000"


def test_scan_finds_metadata_up_to_depth_eight_regardless_of_folder_name(
    spark, tmp_path
):
    files = {
        "metadata.json": '{"session_id": "top"}',
        "_retry/.hidden/metadata.json": "{}",
        "copie été/a=b:c%20[1]/metadata.json": '{"session_id": ""}',
        "1/2/3/4/5/6/7/8/metadata.json": "{}",
        "1/2/3/4/5/6/7/8/9/metadata.json": "{}",
        "near/Metadata.JSON": "{}",
        "binary/metadata.json": b"\xff\xfe",
        "empty/metadata.json": "",
    }
    roots = {
        "gold": write_files(tmp_path, files, mtime=1700.25),
        "inbox": str(tmp_path / "unmounted"),
    }
    parsed_df = parse_files(scan_folders(spark, roots, NOW).files())
    assert collect_tuples(parsed_df, "file_path", "status", "session_id") == [
        ("/gold/1/2/3/4/5/6/7/8/metadata.json", "ok", "8"),
        ("/gold/_retry/.hidden/metadata.json", "ok", ".hidden"),
        ("/gold/binary/metadata.json", "unreadable", None),
        ("/gold/copie été/a=b:c%20[1]/metadata.json", "ok", "a=b:c%20[1]"),
        ("/gold/empty/metadata.json", "invalid_json", None),
        ("/gold/metadata.json", "ok", "top"),
    ]
    assert set(collect_tuples(parsed_df, "layer", "scanned_at", "mtime")) == {
        ("gold", NOW, 1700.25)
    }


def test_scan_reports_undecodable_name_and_continues(spark, tmp_path):
    latin1_name = os.fsdecode("été".encode("latin-1"))
    root = write_files(
        tmp_path, {f"{latin1_name}/metadata.json": "{}", "plain/metadata.json": "{}"}
    )
    scan = scan_folders(spark, {"gold": root}, NOW)
    assert collect_tuples(scan.files(), "file_path") == [("/gold/plain/metadata.json",)]
    assert collect_tuples(scan.errors, "file_path", "error") == [
        ("/gold/", "undecodable_name")
    ]


def test_unlistable_folder_is_reported_as_error_not_empty(spark, tmp_path):
    deep_path = tmp_path.joinpath(*["d" * 99] * ((3990 - len(str(tmp_path))) // 100))
    root = write_files(
        deep_path,
        {f"{SESSION}/metadata.json": "{}", "session_fine/metadata.json": "{}"},
    )
    # An entry that exceeds the OS path length limit makes listing its folder fail, regardless of user privileges.
    folder_fd = os.open(deep_path / SESSION, os.O_RDONLY)
    os.mkdir("x" * 250, dir_fd=folder_fd)
    uploads = UploadFolders(spark, root)
    store = Store(spark, str(tmp_path / "store"))
    assert collect_tuples(uploads.errors) == [(SESSION, "unlistable")]
    assert (
        collect_tuples(
            land_new_sessions(DailyLake(spark, str(tmp_path / "lake")), uploads),
            "status",
        )
        == [("failed",)] * 3
    )
    assert collect_tuples(build_folder_rows(uploads), "metadata_error") == [
        ("unreadable",),
        (None,),
    ]

    scan = scan_folders(spark, {"gold": root}, NOW)
    with pytest.raises(OSError, match=SESSION):
        record_scan(scan, str(tmp_path / "data"))
    assert sync_metadata(store, scan) == 1
    assert collect_tuples(store.read(SCAN_ERRORS), "file_path", "error") == [
        (f"/gold/{SESSION}/", "unlistable")
    ]
    os.rmdir("x" * 250, dir_fd=folder_fd)
    os.close(folder_fd)
    assert sync_metadata(store, scan_folders(spark, {"gold": root}, NOW)) == 1
    assert store.read(SCAN_ERRORS).isEmpty()


def test_upload_listing_includes_empty_folders_and_ignores_root_and_nested_files(
    spark, tmp_path
):
    write_files(
        tmp_path,
        {
            f"{SESSION}/metadata.json": "{}",
            f"{SESSION}/videos/cam.mp4": "",
            "session_file": "",
        },
    )
    (tmp_path / "session_empty").mkdir()
    folders_df = describe_folders(UploadFolders(spark, tmp_path.as_uri()).listing)
    assert collect_tuples(
        folders_df, "session_dir", "landable", "has_metadata", "file_count"
    ) == [
        (SESSION, True, True, 1),
        ("session_empty", False, False, 0),
    ]


@pytest.mark.parametrize("range_bytes", [10**6, 7], ids=["whole", "in splits"])
def test_malformed_field_does_not_affect_rest_of_row(spark, tmp_path, range_bytes):
    expected_by_line = {
        "t,1.5,1744610400000000001,-7,G1, on,1e1,.5": (
            "t",
            1.5,
            1744610400000000001,
            -7,
            "G1",
            " on",
            10.0,
            0.5,
        ),
        "t,nan,1.0,9223372036854775808,\\N,,5d, 1": (
            "t",
            None,
            None,
            None,
            None,
            None,
            None,
            None,
        ),
        't,"1,5",2,3,4,5,6,7,8': ("t", None, None, 2, "3", "4", 5.0, 6.0),
        "timestamp,time_seconds": ("timestamp", *[None] * 7),
        "  ": ("  ", *[None] * 7),
    }
    files = {
        f"{SESSION}/pince1_data.csv": "\r\n"
        + "\r\n\n".join([*expected_by_line, *expected_by_line]),
        f"{SESSION}_bis/pince1_data.csv": "header\nt,1",
        "session_20250102_000000/pince1_data.csv": b"header\nt,1\n\xff\n",
        "session_20250103_000000/pince1_data.csv": "header only",
    }
    samples_df = UploadFolders(
        spark, write_files(tmp_path, files), range_bytes
    ).samples("pince1_data")
    assert_same_rows(
        collect_tuples(samples_df),
        [(SESSION, *row) for row in expected_by_line.values()] * 2,
    )


def test_large_file_is_split_across_tasks_and_only_header_is_skipped(spark, tmp_path):
    csv_text = "".join(f"t,0.1,{i},{i}\n" for i in range(-1, 3000))
    uploads = UploadFolders(
        spark,
        write_files(tmp_path, {f"{SESSION}/tracker_positions.csv": csv_text}),
        1000,
    )
    samples_df = uploads.samples("tracker_positions")
    assert collect_tuples(samples_df, "frame_number") == [(i,) for i in range(3000)]
    assert len(samples_df.inputFiles()) > min(get_task_slots(spark), 5)


def test_unreadable_large_file_does_not_fail_other_files(spark, tmp_path):
    files = {
        f"{SESSION}/{table}.csv": "header\n" + "t,0.1,5\n" * 500
        for table in ("pince1_data", "pince2_data")
    }
    uploads = UploadFolders(
        spark, write_files(tmp_path / "uploads", files), range_bytes=1000
    )
    (tmp_path / "uploads" / SESSION / "pince1_data.csv").unlink()
    report_df = land_new_sessions(DailyLake(spark, str(tmp_path / "lake")), uploads)
    assert collect_tuples(report_df, "status", "row_count") == [
        ("absent", 0),
        ("failed", 0),
        ("landed", 500),
    ]


def test_read_export_assigns_id_to_every_non_empty_line(spark, tmp_path):
    lines = [
        '{"_id": "a1"}',
        '{"_id": {"$oid": "b2"}}',
        '{"_id": 3}',
        "",
        '{"_id": "cut',
    ]
    docs_df = read_export(
        spark, write_files(tmp_path, {"feed.jsonl": "\n".join(lines)}), NOW
    )
    ids_by_doc = dict(collect_tuples(docs_df, "doc", "doc_id"))
    assert [ids_by_doc[line] for line in lines[:3]] == ["a1", "b2", "3"]
    assert len(ids_by_doc) == 4 and len(ids_by_doc[lines[-1]]) == 64


def test_extended_json_values_are_unwrapped(spark, tmp_path):
    date_json = '{"$date": "2025-03-01T08:00:00.5Z"}'
    line = (
        f'{{"_id": "a", "date": {date_json}, "ingested_at": {date_json}, "size_gb": {{"$numberDecimal":"1.5"}}, '
        r'"scenario": "{\"$date\": \"stays\"}"}'
    )
    staged_df = SESSION_STATS.stage(
        read_export(spark, write_files(tmp_path, {"feed.jsonl": line}), NOW)
    )
    assert collect_tuples(
        staged_df, "session_date", "ingested_at", "size_gb", "scenario"
    ) == [
        (date(2025, 3, 1), utc(2025, 3, 1, 8, 0, 0, 500_000), 1.5, '{"$date": "stays"}')
    ]


def test_extended_json_numbers_stay_numeric_and_epoch_timestamps_are_parsed(
    spark, tmp_path
):
    date_json = '{"$date": {"$numberLong": "1740816000000"}}'
    line = (
        f'{{"_id": "a", "date": {date_json}, "ingested_at": {date_json}, "hour": {{"$numberDouble": "9.0"}}, '
        '"failed": {"$numberInt": "1"}, "size_gb": {"$numberDouble": "NaN"}}'
    )
    staged_df = SESSION_STATS.stage(
        read_export(spark, write_files(tmp_path, {"feed.jsonl": line}), NOW)
    )
    assert collect_tuples(
        staged_df, "session_date", "ingested_at", "hour", "failed"
    ) == [(date(2025, 3, 1), utc(2025, 3, 1, 8), 9, None)]
