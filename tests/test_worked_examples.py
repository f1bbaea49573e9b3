"""Check queries against hand-computed results on small synthetic inputs with nulls, ties and boundary values."""

import json
from datetime import date

import pytest

from riglake.plans import examples, named_queries
from riglake.schemas import TRACKER_TABLE
from riglake.streaming.samples import aggregate_session_progress
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_tuples,
    utc,
    write_tables,
)

NAN = float("nan")
JULY, AUGUST = utc(2025, 7, 1), utc(2025, 8, 1)
LONG_SESSION = examples.SESSION_ID

# Columns: session ID, timestamp string, seconds, nanoseconds, frame number, and tracker 1's position and rotation.
TRACKER_ROWS = [
    ("a", "2025-03-01T08:00:00", 0.0, 0, 0, 1.0, 0.0, None, 1.0, 0.0, 0.0, 0.0),
    (
        "a",
        "2025-03-01T08:00:02.26",
        0.9,
        2 * 10**9,
        7,
        0.0,
        NAN,
        None,
        0.5,
        0.0,
        0.0,
        0.0,
    ),
    ("a", None, 1.0, None, None, 0.0, 3.0, None),
    ("b", "timestamp", -1.0, 5, 3, 2.0, 2.0, 2.0),
    (LONG_SESSION, None, None, None, None, 0.00016, None, NAN),
    (LONG_SESSION, None, None, None, None, None, None, 1.0),
]
# Columns: session ID, timestamp string, seconds, nanoseconds, device clock, device ID, switch, opening and angle.
GRIPPER1_ROWS = [
    ("a", None, 0.5, 0, 100, "G", None, 1.0, 10.0),
    ("a", None, None, 10**9, 1103, "G", None, 2.006, None),
    ("a", None, None, 2 * 10**9, 0, None, None, None, None),
    ("b", None, None, None, None, "g", None, NAN, 1.0),
]
GRIPPER2_ROWS = [("a", None, None, None, 5, "G", None, 4.0, 20.0)]


def make_document_rows(extracted_at, **docs):
    return [(doc_id, extracted_at, json.dumps(doc)) for doc_id, doc in docs.items()]


def make_report(operator, session_date, **overrides):
    return {
        "operator": operator,
        "date": session_date,
        "station_id": "R",
        "duration_s": 3600,
        "failed": False,
    } | overrides


def metadata(path, scanned_at, mtime, **document):
    return (
        f"{path}/metadata.json",
        path.split("/")[1],
        scanned_at,
        mtime,
        json.dumps(document),
    )


REPORTS = {
    "a": make_report("ana", "2025-03-01", duration_s=3, scenario="fold"),
    "b": make_report("ANA", "2025-03-07", failed=True),
    "c": make_report("bo", "2025-03-08"),
    "d": make_report("bo", "2025-04-01", failed=None, hour="soon"),
}
BASE_METADATA = {
    "start_time": "2025-03-01T08:00:00Z",
    "cameras": {"0": {"serial": "C"}},
}
TABLES = {
    "tracker_positions": TRACKER_ROWS,
    "pince1_data": GRIPPER1_ROWS,
    "pince2_data": GRIPPER2_ROWS,
    "kafka_session_docs": make_document_rows(JULY, a=REPORTS["a"], b={}, e={})
    + make_document_rows(AUGUST, **REPORTS),
    "session_stat_docs": make_document_rows(
        AUGUST, c=make_report("BO", "2025-03-08", duration_s=7200, hour=9)
    ),
    "operator_docs": make_document_rows(
        JULY, o1={"username": "ana"}, o2={"username": "Ana"}, o3={"username": "bo"}
    ),
    "layer_files": [
        metadata(
            "/inbox/a",
            JULY,
            3600.0,
            **BASE_METADATA,
            duration_seconds=9,
            trackers={"1": {"serial": "T"}},
        ),
        metadata(
            "/gold/a",
            JULY,
            10800.0,
            **BASE_METADATA,
            duration_seconds=1,
            scenario="Fold",
            trackers={"1": {"serial": ""}},
        ),
        metadata(
            "/gold/a",
            AUGUST,
            10801.0,
            **BASE_METADATA,
            duration_seconds=1,
            scenario="Fold",
            notes="edited",
        ),
        metadata("/inbox/b", JULY, 1.0, cameras={"1": {"serial": "C"}}),
        ("/inbox/b/metadata.json", "inbox", AUGUST, 9.0, "{"),
    ],
    "raw_session_files": [
        ("session_20250301_000000", "metadata.json", utc(2025, 3, 2), "{}"),
        ("session_20250301_010000", "metadata.json", utc(2025, 3, 1, 2), "{}"),
        ("session_20250301_010000", "notes.txt", utc(2025, 3, 2, 1, 2), ""),
    ],
}

# Query name -> (filter to keep the example small, columns to compare or "" for all, expected rows).
EXAMPLES = {
    "session_tracker_summary": (
        "length(session_id) = 1",
        "session_id frame_count first_frame last_frame avg_t1_x avg_t1_y avg_t1_z duration_s end_clock",
        [
            ("a", 3, 0, 7, 0.333333, NAN, None, 2.3, "08:00:02"),
            ("b", 1, 3, 3, 2.0, 2.0, 2.0, None, ""),
        ],
    ),
    "session_gripper_summary": (
        "true",
        "",
        [
            ("a", "G", 3, 2.34, 4.0, 15.0),
            ("a", None, 1, None, None, None),
            ("b", "g", 1, NAN, NAN, 1.0),
        ],
    ),
    "frames_per_session": (
        "true",
        "",
        [(LONG_SESSION, 2, 1), ("b", 1, 2), ("a", 3, 3)],
    ),
    "tracker_mean_position": ("true", "", [(0.0002, None, NAN, 2)]),
    "gripper_stats_by_session": (
        "true",
        "",
        [("a", "G", 1.5, 2.01, 2), ("a", None, None, None, 2), ("b", "g", NAN, NAN, 1)],
    ),
    "tracker_poses": (
        "session_id = 'b'",
        "tracker_num frame_number x",
        [(1, 3, 2.0), (2, 3, None), (3, 3, None)],
    ),
    "chart_series": (
        "session_id = 'b'",
        "series x y",
        [
            *((f"tracker_1_{axis}", 3, 2.0) for axis in "xyz"),
            ("ouverture_mm", None, NAN),
            ("angle_deg", None, 1.0),
        ],
    ),
    "chart_downsample": (
        "table_name = 'tracker_positions'",
        "series second_no samples y_min y_max y_mean",
        [
            ("tracker_1_x", 0, 2, 0.0, 1.0, 0.5),
            ("tracker_1_x", 1, 1, 0.0, 0.0, 0.0),
            ("tracker_1_y", 0, 1, 0.0, 0.0, 0.0),
            ("tracker_1_y", 1, 1, 3.0, 3.0, 3.0),
        ],
    ),
    "tracker_device_health": (
        "true",
        "",
        [("T", 1, 3, 3, 1, 1.0), (None, 3, 15, 14, 0, 14 / 15)],
    ),
    "gripper_clock_drift": ("true", "", [("pince1_data", "a", 3, 1, 1.0, 3.0)]),
    "feed_reconciliation": (
        "true",
        "",
        [("c", "duration_s", "conflict"), ("c", "hour", "only_stats")],
    ),
    "feed_field_quality": (
        "source = 'kafka_sessions' AND field IN ('failed', 'hour')",
        "extracted_at field docs missing unfit usable",
        [
            (JULY, "failed", 3, 2, 0, 1),
            (JULY, "hour", 3, 3, 0, 0),
            (AUGUST, "failed", 4, 1, 0, 3),
            (AUGUST, "hour", 4, 3, 1, 0),
        ],
    ),
    "feed_churn": (
        "source = 'kafka_sessions'",
        "extracted_at docs appeared changed unchanged vanished",
        [(JULY, 3, 3, 0, 0, 0), (AUGUST, 4, 2, 1, 1, 1)],
    ),
    "fact_best_layer": (
        "true",
        "session_id operator_id layer",
        [
            ("a", "o1", "gold"),
            ("b", "o1", "inbox"),
            ("c", "o3", None),
            ("d", "o3", None),
            ("e", None, None),
        ],
    ),
    "rollup_overcount": (
        "overcount_factor > 1 OR session_date IS NULL",
        "",
        [
            (date(2025, 3, 1), 4, 1, 1, 12 / 3600, 3 / 3600, 4.0),
            (date(2025, 3, 7), 2, 1, 1, 2.0, 1.0, 2.0),
            (None, 1, 1, 0, 0.0, 0.0, 1.0),
        ],
    ),
    "operator_match_audit": (
        "true",
        "",
        [
            ("ANA", 2, "ambiguous", 2, 3603 / 3600, 2),
            ("BO", 1, "matched", 2, 3.0, 2),
            (None, 0, "unmatched", 1, None, 0),
        ],
    ),
    "operator_monthly_ranking": (
        "true",
        "month operator_id sessions accepted site_rank accepted_change",
        [
            ("2025-03", "o1", 2, 1, 1, None),
            ("2025-03", "o3", 1, 1, 1, None),
            ("2025-04", "o3", 1, 0, 1, -1),
        ],
    ),
    "rig_failure_trend": (
        "month(session_date) = 3",
        "session_date sessions_7d failures_7d failed_rate_7d",
        [
            (date(2025, 3, 1), 1, 0, 0.0),
            (date(2025, 3, 7), 2, 1, 0.5),
            (date(2025, 3, 8), 2, 1, 0.5),
        ],
    ),
    "session_coverage": (
        "session_id IN ('a', 'c', 'session_20250301_000000')",
        "",
        [
            ("a", True, False, False, 2, 3, 3, 1),
            ("c", True, True, False, 0, 0, 0, 0),
            ("session_20250301_000000", False, False, True, 0, 0, 0, 0),
        ],
    ),
    "duration_crosscheck": (
        "true",
        "",
        [
            ("a", 2.0, 1.0, 3.0, "ok"),
            ("b", 0.0, None, 3600.0, "mismatch"),
            (LONG_SESSION, None, None, None, "unknown"),
        ],
    ),
    "metadata_feed_conflicts": (
        "true",
        "",
        [
            ("a", "gold", "scenario", "fold", "Fold"),
            ("b", "inbox", "failed", "true", "false"),
        ],
    ),
    "sync_run_counts": (
        "true",
        "",
        [
            (JULY, "inbox", 2, 0, 0, 0, 2, 2, 1),
            (JULY, "gold", 1, 0, 0, 0, 1, 1, 1),
            (AUGUST, "inbox", 0, 1, 0, 1, 0, 0, 0),
            (AUGUST, "gold", 0, 0, 1, 0, 0, 0, 0),
        ],
    ),
    "layer_funnel": (
        "true",
        "",
        [("2025-03", 1, 1, 0, 0, 1, 1, 1.0), (None, 1, 1, 0, 0, 0, 0, 0.0)],
    ),
    "layer_metadata_drift": (
        "true",
        "",
        [
            ("a", "inbox", "gold", "duration_seconds"),
            ("a", "inbox", "gold", "scenario"),
        ],
    ),
    "layer_promotion_lag": ("true", "", [("inbox", "gold", 1, 0, 2.0, 2.0)]),
    "layer_storage_growth": (
        "layer = 'inbox'",
        "scanned_at sessions unsized_sessions held_gb",
        [(JULY, 2, 2, 0.0), (AUGUST, 1, 1, 0.0)],
    ),
    "device_usage": (
        "true",
        "device_kind serial sessions slots last_used",
        [
            ("camera", "C", 2, 2, utc(2025, 3, 1, 8)),
            ("tracker", "T", 1, 1, utc(2025, 3, 1, 8)),
        ],
    ),
    "missed_metadata_edits": (
        "true",
        "scanned_at file_path loaded_at",
        [(AUGUST, "/gold/a/metadata.json", JULY)],
    ),
    "orphaned_catalog_sessions": (
        "true",
        "layer session_id fate",
        [("inbox", "a", "vanished"), ("inbox", "b", "broken")],
    ),
    "upload_delay_daily": ("true", "", [(date(2025, 3, 1), 2, 1, 1441.0, 1442.0)]),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, data_dir, name):
    condition, columns, expected = EXAMPLES[name]
    assert_same_rows(
        collect_tuples(
            named_queries()[name](spark, data_dir).filter(condition), *columns.split()
        ),
        expected,
    )


def test_calibration_requires_ten_distinct_openings_and_excludes_saturated_readings(
    spark, tmp_path
):
    readings = [
        ("G", opening, 1 + 2 * opening + residual)
        for opening in range(10)
        for residual in (-0.5, 0.5)
    ]
    readings += [
        ("G", 655.35, 0.0),
        ("G", 5, NAN),
        *(("few", opening % 9, 0.0) for opening in range(20)),
    ]
    rows = [
        {
            "session_id": "s",
            "pince_id": device_id,
            "ouverture_mm": opening,
            "angle_deg": angle,
        }
        for device_id, opening, angle in readings
    ]
    calibration_df = named_queries()["gripper_calibration_fit"](
        spark, write_tables(tmp_path, pince2_data=rows)
    )
    assert_same_rows(
        collect_tuples(calibration_df), [("pince2_data", "G", 20, 2.0, 1.0, 0.5)]
    )


def test_session_progress_reports_latest_complete_position(spark):
    positions = {
        1: (1.0, 1.0, 1.0),
        2: (0.0, 5.0, 6.0),
        3: (9.0, NAN, 9.0),
        None: (8.0, 8.0, 8.0),
    }
    rows = [
        ("s", None, None, timestamp_ns, timestamp_ns, *position)
        for timestamp_ns, position in positions.items()
    ]
    assert collect_tuples(
        aggregate_session_progress(
            make_input_df(spark, TRACKER_TABLE, [*rows, ("unseen",)])
        )
    ) == [
        ("s", 4, 3, 1, 3, 0.0, 5.0, 6.0),
        ("unseen", 1, *[None] * 6),
    ]
