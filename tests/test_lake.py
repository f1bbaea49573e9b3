"""Tests for lake table creation, ingestion, refresh and compaction."""

import uuid
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from riglake.console import register_temp_views, run_statement
from riglake.lake.by_day import DailyLake, RowCountError
from riglake.lake.by_session import SessionExistsError, SessionLake
from riglake.lake.landing import (
    NoSessionsError,
    land_new_sessions,
    reland_sessions,
    require_sessions,
)
from riglake.lake.layered import LayeredLake
from riglake.plans.lake import list_sessions
from riglake.samples.summaries import build_session_list
from riglake.schemas import SAMPLE_TABLES, TRACKER_TABLE
from riglake.sources.uploads import UploadFolders
from tests.support import physical_plan, make_input_df, collect_tuples, write_files

FIRST, SECOND, THIRD = (f"session_2025010{day}_000000" for day in (1, 2, 3))
SAME_DAY_SESSION = "session_20250101_120000"


@pytest.fixture
def by_session(spark, tmp_path):
    return SessionLake(
        spark, str(tmp_path / "it's a lake"), f"test_{uuid.uuid4().hex}"
    ).declare()


@pytest.fixture
def by_day(spark, tmp_path):
    return DailyLake(spark, str(tmp_path / "it's a lake"))


@pytest.fixture(params=["by_session", "by_day"])
def lake(request):
    return request.getfixturevalue(request.param)


def make_csv(*timestamps):
    return "header\n" + "".join(
        f"t,0.0,{timestamp_ns},1\n" for timestamp_ns in timestamps
    )


def make_tracker_tables(spark, *session_ids):
    return {
        TRACKER_TABLE: make_input_df(
            spark, TRACKER_TABLE, [(sid, "t", 0.0, 1) for sid in session_ids]
        )
    }


def test_landing_is_idempotent_and_reports_status_per_file(spark, lake, tmp_path):
    lake.put_sessions(make_tracker_tables(spark, FIRST))
    files = {
        f"{FIRST}/tracker_positions.csv": make_csv(8, 9),
        f"{FIRST}/pince1_data.csv": make_csv(5, 5, 4),
        f"{SECOND}/tracker_positions.csv": b"\xff",
        f"{SECOND}/pince2_data.csv": make_csv(),
        f"{THIRD}_bis/tracker_positions.csv": make_csv(1),
    }
    uploads = UploadFolders(spark, write_files(tmp_path / "uploads", files))
    assert collect_tuples(land_new_sessions(lake, uploads)) == [
        (FIRST, "pince1_data", "landed", 3, 5),
        (FIRST, "pince2_data", "absent", 0, None),
        (FIRST, "tracker_positions", "present", 1, 1),
        (SECOND, "pince1_data", "absent", 0, None),
        (SECOND, "pince2_data", "landed", 0, None),
        (SECOND, "tracker_positions", "failed", 0, None),
    ]
    inventory_before_rerun = collect_tuples(lake.inventory())
    assert (FIRST, "pince1_data", "present", 3, 5) in collect_tuples(
        land_new_sessions(lake, uploads)
    )
    assert collect_tuples(lake.inventory()) == inventory_before_rerun


def test_read_by_session_prunes_other_partitions(spark, lake, tmp_path):
    lake.put_sessions(
        make_tracker_tables(spark, FIRST, SAME_DAY_SESSION, SECOND, "undated")
    )
    (file,) = tmp_path.rglob("*=*2025*01*02*/*.parquet")
    file.write_text("made-up damage that any read would stumble over")
    assert collect_tuples(
        lake.read(TRACKER_TABLE, [FIRST, "undated"]), "session_id", "timestamp_ns"
    ) == [
        (FIRST, 1),
        ("undated", 1),
    ]


def test_landing_in_layered_lake_skips_archived_sessions(spark, lake, tmp_path):
    archive = DailyLake(spark, str(tmp_path / "archive"))
    archive.compact(make_tracker_tables(spark, FIRST, FIRST, SECOND))
    layered = LayeredLake(lake, archive.read)
    files = {f"{sid}/tracker_positions.csv": make_csv(9) for sid in (FIRST, THIRD)}
    report_df = land_new_sessions(
        layered, UploadFolders(spark, write_files(tmp_path / "uploads", files))
    )
    assert collect_tuples(report_df.filter("row_count > 0"), "status", "row_count") == [
        ("landed", 1),
        ("present", 2),
    ]
    assert collect_tuples(lake.sessions(TRACKER_TABLE)) == [(THIRD,)]

    layered.put_sessions(make_tracker_tables(spark, FIRST))
    assert collect_tuples(
        layered.read(TRACKER_TABLE, [FIRST, SECOND]), "session_id"
    ) == [(FIRST,), (SECOND,)]
    assert collect_tuples(archive.read(TRACKER_TABLE), "session_id") == [
        (FIRST,),
        (FIRST,),
        (SECOND,),
    ]


def test_session_inventory_lists_and_reads_files_on_executors(spark, by_session):
    rows = [(FIRST, "t", 0.0, 7), (FIRST, "t", 0.0, -2), (FIRST,), (SECOND,)]
    by_session.put_sessions({TRACKER_TABLE: make_input_df(spark, TRACKER_TABLE, rows)})
    external_writer = make_input_df(
        spark, TRACKER_TABLE, [(FIRST, "t", 0.0, 2**62 + 1)]
    ).write
    external_writer.parquet(
        f"{by_session.root}/{TRACKER_TABLE}", "append", partitionBy="session_id"
    )
    inventory_df = by_session.inventory()
    assert collect_tuples(inventory_df.drop("table_name")) == [
        (FIRST, 4, -2, 2**62 + 1),
        (SECOND, 1, None, None),
    ]
    assert not any("session_id=" in file for file in inventory_df.inputFiles())


def test_landing_does_not_duplicate_written_but_unregistered_partition(
    spark, by_session, tmp_path
):
    writer = make_tracker_tables(spark, FIRST)[TRACKER_TABLE].write
    writer.parquet(
        f"{by_session.root}/{TRACKER_TABLE}", "append", partitionBy="session_id"
    )
    with pytest.raises(SessionExistsError):
        by_session.put_sessions(make_tracker_tables(spark, FIRST, FIRST))
    uploads = UploadFolders(
        spark,
        write_files(
            tmp_path / "uploads", {f"{FIRST}/tracker_positions.csv": make_csv(1)}
        ),
    )
    assert (FIRST, TRACKER_TABLE, "present", 1, 1) in collect_tuples(
        land_new_sessions(by_session.declare(), uploads)
    )
    assert collect_tuples(
        spark.table(by_session.name_of(TRACKER_TABLE)), "session_id"
    ) == [(FIRST,)]


def test_landing_registers_only_its_own_partitions(spark, by_session):
    external_writer = make_tracker_tables(spark, FIRST)[TRACKER_TABLE].write
    external_writer.parquet(
        f"{by_session.root}/{TRACKER_TABLE}", "append", partitionBy="session_id"
    )
    by_session.put_sessions(make_tracker_tables(spark, SECOND))
    assert collect_tuples(
        spark.sql(f"SHOW PARTITIONS {by_session.name_of(TRACKER_TABLE)}")
    ) == [(f"session_id={SECOND}",)]
    assert [
        FIRST in file
        for file in by_session.read(TRACKER_TABLE, [FIRST, THIRD]).inputFiles()
    ] == [True]


def test_qualified_table_names_resolve_in_both_layouts(spark, lake):
    lake.put_sessions(make_tracker_tables(spark, FIRST, FIRST, SECOND))
    register_temp_views(lake.read_all())
    count_sql = "SELECT session_id, COUNT(*) AS frames FROM robotics.tracker_positions GROUP BY session_id"
    assert collect_tuples(run_statement(spark, count_sql)) == [(FIRST, 2), (SECOND, 1)]
    quoted_sql = "SELECT '😀 robotics.pince1_data', count(*) FROM `Robotics` /* a comment */ . pince1_data"
    assert collect_tuples(run_statement(spark, quoted_sql)) == [
        ("😀 robotics.pince1_data", 0)
    ]
    assert collect_tuples(
        run_statement(spark, "SHOW TABLES IN robotics"), "tableName"
    ) == sorted(zip(SAMPLE_TABLES))


def test_repeated_same_day_appends_keep_file_count_bounded(
    spark, by_day, tmp_path, monkeypatch
):
    monkeypatch.setattr("riglake.lake.by_day.MAX_DAY_PARTS", 2)
    session_ids = [f"session_20250101_00000{i}" for i in range(5)]
    for sid in session_ids:
        by_day.put_sessions(make_tracker_tables(spark, sid))
        by_day.expire(keep=1)
    assert collect_tuples(by_day.read(TRACKER_TABLE), "session_id") == list(
        zip(session_ids)
    )
    assert (
        len(list(tmp_path.rglob("batch=*"))) == len(list(tmp_path.rglob("*.json"))) == 1
    )


def test_declare_is_idempotent_and_preserves_special_character_session_ids(
    spark, by_session
):
    special_ids = ["", "007", "a+b 100%", "a/b=c", "x' OR '1'='1", "y\\${env:HOME}"]
    by_session.put_sessions(make_tracker_tables(spark, *special_ids))
    assert collect_tuples(by_session.declare().describe()) == [
        ("pince1_data", 8, 0, 0),
        ("pince2_data", 8, 0, 0),
        ("tracker_positions", 25, 6, 6),
    ]
    sessions_df = by_session.sessions(TRACKER_TABLE)
    assert (
        collect_tuples(sessions_df)
        == collect_tuples(by_session.inventory(), "session_id")
        == list(zip(special_ids))
    )
    assert "FileScan" not in physical_plan(sessions_df)
    assert by_session.read(TRACKER_TABLE, special_ids).count() == len(special_ids)


def test_describe_scans_partitions_in_batches(spark, by_session, monkeypatch):
    by_session.put_sessions(
        make_tracker_tables(spark, "", "007", FIRST, FIRST, SECOND, "é")
    )
    batch_sizes = []

    def record_batch_size(df):
        batch_sizes.append(df.count())
        return df

    monkeypatch.setattr("riglake.lake.by_session.PARTITIONS_PER_SCAN", 2)
    monkeypatch.setattr("riglake.lake.by_session.materialize", record_batch_size)
    assert (TRACKER_TABLE, 25, 5, 6) in collect_tuples(by_session.describe())
    assert sorted(batch_sizes) == [0, 0, 1, 2, 2]


def test_declare_rejects_namespace_used_by_another_lake(spark, by_session, tmp_path):
    with pytest.raises(ValueError, match="already"):
        SessionLake(spark, str(tmp_path / "elsewhere"), by_session.namespace).declare()


def test_missing_lake_has_no_sessions(spark, tmp_path):
    root = str(tmp_path / "missing")
    for missing_lake in (
        SessionLake(spark, root, "never_declared"),
        DailyLake(spark, root),
    ):
        assert build_session_list(missing_lake.sessions(TRACKER_TABLE)).isEmpty()
    assert list_sessions(spark, root).isEmpty()
    assert not (tmp_path / "missing").exists()


def test_require_sessions_raises_when_uploads_have_no_sessions(spark, tmp_path):
    with pytest.raises(NoSessionsError):
        require_sessions(
            UploadFolders(spark, write_files(tmp_path, {"session_draft/notes.txt": ""}))
        )


def test_refresh_upserts_sessions_and_rewrites_only_affected_partitions(
    spark, by_day, tmp_path
):
    by_day.put_sessions(
        make_tracker_tables(spark, FIRST, FIRST, FIRST, SAME_DAY_SESSION, SECOND)
    )
    uploaded = {FIRST: make_csv(8, 9), SECOND: make_csv(), THIRD: make_csv(7)}
    root = write_files(
        tmp_path / "uploads",
        {f"{sid}/tracker_positions.csv": text for sid, text in uploaded.items()},
    )
    assert collect_tuples(
        reland_sessions(by_day, UploadFolders(spark, root)).drop("table_name")
    ) == [
        (FIRST, "replaced", 3, 2, 9),
        (SAME_DAY_SESSION, "kept", 1, 1, 1),
        (SECOND, "kept", 1, 1, 1),
        (THIRD, "added", 0, 1, 7),
    ]
    rows_before_rerun = collect_tuples(by_day.read(TRACKER_TABLE))
    reland_sessions(by_day, UploadFolders(spark, root))
    assert collect_tuples(by_day.read(TRACKER_TABLE)) == rows_before_rerun
    assert len(list(tmp_path.rglob("capture_date=2025-01-02"))) == 1


def test_upsert_scans_only_affected_date_partitions(spark, by_day, monkeypatch):
    by_day.put_sessions(
        make_tracker_tables(spark, FIRST, SECOND, "session_00010101_000000")
    )
    original_scan, scanned = by_day._scan, []
    monkeypatch.setattr(
        by_day,
        "_scan",
        lambda table, parts: scanned.extend(parts) or original_scan(table, parts),
    )
    by_day.put_sessions(
        make_tracker_tables(spark, SAME_DAY_SESSION, "session_00010101_000000")
    )
    assert {part[-10:] for part in scanned} == {"2025-01-01", "0001-01-01"}
    assert by_day.read(TRACKER_TABLE).count() == 4


def test_upsert_replaces_sessions_without_capture_date(spark, by_day):
    by_day.put_sessions(make_tracker_tables(spark, "one", "one", "other"))
    by_day.put_sessions(make_tracker_tables(spark, "one"))
    assert collect_tuples(by_day.read(TRACKER_TABLE), "session_id") == [
        ("one",),
        ("other",),
    ]


def test_upsert_is_atomic_across_tables(spark, by_day):
    by_day.put_sessions(make_tracker_tables(spark, FIRST))
    failing_df = make_input_df(spark, "pince1_data", [(FIRST,)]).withColumn(
        "sw", raise_error("gone").cast("string")
    )
    with pytest.raises(PySparkException):
        by_day.put_sessions(
            make_tracker_tables(spark, FIRST, FIRST) | {"pince1_data": failing_df}
        )
    assert by_day.read(TRACKER_TABLE).count() == 1


def test_compaction_preserves_input_rows_and_overwrites_previous_output(spark, by_day):
    by_day.compact(make_tracker_tables(spark, THIRD))
    samples = make_tracker_tables(
        spark, FIRST, FIRST, "session_20250230_000000", "other"
    )
    by_day.compact(samples)
    by_day.compact(by_day.read_all())
    assert collect_tuples(by_day.read(TRACKER_TABLE)) == collect_tuples(
        samples[TRACKER_TABLE]
    )
    daily_counts = collect_tuples(
        by_day.daily_inventory(), "capture_date", "sessions", "row_count"
    )
    assert daily_counts == [(date(2025, 1, 1), 1, 2), (None, 2, 2)]


def test_compaction_is_not_published_on_row_count_mismatch(spark, by_day, monkeypatch):
    by_day.compact(make_tracker_tables(spark, FIRST))
    original_write = by_day._write
    monkeypatch.setattr(
        by_day, "_write", lambda table, df: original_write(table, df.limit(1))
    )
    with pytest.raises(RowCountError):
        by_day.compact(make_tracker_tables(spark, SECOND, THIRD))
    assert collect_tuples(by_day.read(TRACKER_TABLE), "session_id") == [(FIRST,)]
