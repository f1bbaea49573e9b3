"""End-to-end CLI tests, from input files to query results."""

import json
import uuid

import pyarrow.parquet as pq
import pytest

from riglake.cli import main
from tests.support import sample_data_dir, write_files

SESSION = "session_20250301_080000"


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv, exit_code=0):
        assert main([str(argument) for argument in argv]) == exit_code
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_land_query_and_paginate_uploads(run, tmp_path):
    namespace = f"test_{uuid.uuid4().hex}"
    lake_args = ["--lake", tmp_path / "lake", "--namespace", namespace]
    upload_args = ["--uploads", tmp_path / "uploads"]
    assert run("sessions", *lake_args) == []
    run("land", *upload_args, *lake_args, exit_code=1)

    frames = "".join(f"t{i},0.{i},{i},{i},1,2,3,1,0,0,0,4,5,6\n" for i in (2, 0, 1))
    files = {
        f"{SESSION}/tracker_positions.csv": f"header\n{frames}",
        f"{SESSION}/pince2_data.csv": "header\nt,0.1,1,2,G1,ON,30.5,12\n",
        f"{SESSION}/metadata.json": '{"scenario": "Folding"}',
    }
    write_files(tmp_path / "uploads", files)
    assert sorted(row["status"] for row in run("land", *upload_args, *lake_args)) == [
        "absent",
        "landed",
        "landed",
    ]
    assert [row["session_id"] for row in run("sessions", *lake_args)] == [SESSION]
    assert [
        (row["frame_count"], row["pince_id"])
        for row in run("sessions", SESSION, *lake_args)
    ] == [(3, "G1")]
    assert run(
        "sql", f"SELECT count(*) AS n FROM {namespace}.tracker_positions", *lake_args
    ) == [{"n": 3}]
    assert run("metadata", *upload_args, "--search", "fold") == [
        {"session_dir": SESSION}
    ]
    assert {
        row["capture_date"]
        for row in run("compact", *lake_args, "--target", tmp_path / "by-day")
    } == {"2025-03-01"}
    for layout_args in (lake_args, ["--lake", tmp_path / "by-day"]):
        assert [
            (row["frames"], row["gaps"])
            for row in run("query", "tracker_frame_gaps", *layout_args)
        ] == [(3, 0)]
    assert [
        row["leaf_path"] for row in run("query", "metadata_leaves", *upload_args)
    ] == ["/scenario"]
    new_lake_args = [
        "--lake",
        tmp_path / "fresh",
        "--namespace",
        f"{namespace}_fresh",
        "--archive",
        tmp_path / "by-day",
    ]
    assert sorted(
        row["status"] for row in run("land", *upload_args, *new_lake_args)
    ) == ["absent", "present", "present"]

    with pytest.raises(SystemExit, match="laid out by session"):
        run("land", *upload_args, *lake_args, "--refresh")
    assert {
        row["action"]
        for row in run("land", *upload_args, "--lake", tmp_path / "by-day", "--refresh")
    } == {"replaced"}

    (pose,) = run(
        "page", SESSION, *lake_args, "--offset", 1, "--limit", 1, "--tracker", 2
    )
    assert (pose["row_no"], pose["frame_number"], pose["x"], pose["qw"]) == (
        2,
        1,
        4.0,
        None,
    )
    assert len(run("page", SESSION, *lake_args, "--tracker", 4)[0]) == 1 + 26
    assert list(run("page", SESSION, *lake_args, "--display")[0])[1:4] == [
        "frame_number",
        "timestamp_text",
        "tracker_1_x",
    ]
    assert (
        len(run("page", SESSION, *lake_args, "--table", "pince2_data", "--display")[0])
        == 1 + 6
    )


def test_sync_builds_rollup_from_layers_and_exports(run, tmp_path):
    files = {
        f"gold/{SESSION}/metadata.json": "{}",
        "stops.jsonl": json.dumps(
            {"_id": "1", "session_id": SESSION, "operator": "ANA", "duration_s": 1800}
        ),
        "staff.jsonl": json.dumps(
            {"_id": "op-1", "username": "ana", "cost_profile": {"hourly_cost": "20"}}
        ),
    }
    write_files(tmp_path, files)
    store_args = ["--store", tmp_path / "store"]
    export_args = [
        "--kafka-sessions",
        tmp_path / "stops.jsonl",
        "--operators",
        tmp_path / "staff.jsonl",
    ]
    run(
        "sync",
        *store_args,
        "--layer",
        f"gold={tmp_path / 'gold'}",
        *export_args,
        "--keep-rollup",
    )

    assert run("sql", "SELECT layer FROM fact_capture_sessions", *store_args) == [
        {"layer": "gold"}
    ]
    assert run(
        "sql", "SELECT labor_cost_proxy AS cost FROM operator_activity", *store_args
    ) == [{"cost": 10.0}]
    assert {
        row["labor_cost"] for row in run("query", "site_shift_cost", *store_args)
    } == {10.0}
    run("query", "changed_files", *store_args, exit_code=1)
    run("sql", "DELETE FROM catalog_sessions", *store_args, exit_code=1)
    with pytest.raises(SystemExit, match="nothing at"):
        run("sql", "SELECT * FROM catalog_sessions", "--store", tmp_path / "mistyped")
    with pytest.raises(SystemExit, match="failed"):
        run("sync", *store_args, "--operators", tmp_path / "missing.jsonl")


def test_audit_queries_read_recorded_scans_and_extracts(run, tmp_path):
    data_args = ["--data", tmp_path / "tables"]
    for rate in (10, 12):
        # The password is a dummy test value.
        operator_json = json.dumps(
            {
                "_id": "op-1",
                "password": "made-up-secret",
                "cost_profile": {"hourly_cost": rate},
            }
        )
        files = {
            "gold/s/metadata.json": f'{{"take": {rate}}}',
            "gold/s/cam.mp4": "",
            "staff": f"{operator_json}\n{operator_json[:-3]}",
        }
        write_files(tmp_path, files)
        run(
            "record",
            *data_args,
            "--layer",
            f"gold={tmp_path / 'gold'}",
            "--operators",
            tmp_path / "staff",
        )

    assert [
        row["files_listed"]
        for row in run("query", "discover_metadata_counts", *data_args)
    ] == [2, 2]
    assert [
        (row["old_value"], row["new_value"])
        for row in run("query", "metadata_key_edits", *data_args)
    ] == [("10", "12")]
    assert [
        row["hourly_cost"] for row in run("query", "operator_history", *data_args)
    ] == [10, 12]
    assert "secret" not in str(
        pq.read_table(tmp_path / "tables/operator_docs.parquet").to_pylist()
    )


def test_named_query_accepts_arguments_and_writes_parquet(run, tmp_path):
    query_args = [
        "query",
        "session_metadata_lookup",
        "--data",
        sample_data_dir("sf0.001"),
        "--set",
        'session_ids=["x"]',
    ]
    assert run(*query_args, "--output", tmp_path / "result") == []
    assert pq.read_table(tmp_path / "result").column("session_dir").to_pylist() == [
        "session_x"
    ]
    with pytest.raises(SystemExit, match="it takes session_ids"):
        run(*query_args, "--set", "session=x")


def test_stream_processes_available_data_and_stops(run, tmp_path):
    frames = pq.read_table(f"{sample_data_dir('sf0.001')}/tracker_positions.parquet")
    pq.write_to_dataset(frames, tmp_path / "tracker_positions.parquet")
    run(
        "stream",
        "progress",
        "--data",
        tmp_path,
        "--target",
        tmp_path / "store",
        "--checkpoint",
        tmp_path / "progress",
    )
    total = run(
        "sql",
        "SELECT sum(frame_count) AS frames FROM session_progress",
        "--store",
        tmp_path / "store",
    )
    assert total == [{"frames": len(frames)}]
