"""Tests for the audit reports on small histories with hand-computed results. Malformed files are synthetic."""

import json
from datetime import date
from itertools import groupby, pairwise

from riglake.catalog import audit
from riglake.catalog.documents import accepted, parse_files
from riglake.lake.upload_reports import profile_csv_errors
from riglake.marts.history import build_operator_versions, restate_costs
from riglake.marts.workforce import find_double_bookings
from riglake.operators.rows import create_local_df
from riglake.sources.tables import read_table
from riglake.sources.uploads import Uploads
from tests.support import sample_data_dir, make_input_df, collect_tuples, utc

JUNE, JULY, AUGUST, SEPTEMBER = SCANS = [utc(2025, month, 1) for month in (6, 7, 8, 9)]


def make_scans(spark, **histories):
    """Build a layer_files DataFrame from each file's contents at successive scans, with a new mtime per scan."""
    rows = [
        (
            f"/gold/{name}/metadata.json",
            "gold",
            scanned_at,
            scanned_at.timestamp(),
            text,
        )
        for name, texts in histories.items()
        for scanned_at, text in zip(SCANS, texts)
    ]
    return make_input_df(spark, "layer_files", rows)


def test_retry_backlog_counts_only_failures_since_last_load(spark):
    files_df = make_scans(
        spark,
        relapsed=["{", "{}", "[]", None],
        mended=["{", "{}"],
        never=[""] * 4,
        vanished=["", ""],
    )
    assert collect_tuples(audit.get_retry_backlog(files_df).drop("layer")) == [
        ("/gold/never/metadata.json", "invalid_json", JUNE, SEPTEMBER, 4, False),
        ("/gold/relapsed/metadata.json", "unreadable", AUGUST, SEPTEMBER, 2, True),
    ]


def test_key_diff_reports_value_changes_and_ignores_json_formatting(spark):
    versions = [
        '{"a": {"x": 1, "y": "é"}, "gain": NaN, "old": null}',
        '{"old": null, "gain": null, "a": {"y": "\\u00e9", "x": 1.0}}',
        "{",
        '{"a": {"x": 2, "y": "é"}, "gain": null, "new": null}',
    ]
    assert collect_tuples(
        audit.diff_top_level_keys(make_scans(spark, s=versions)).drop(
            "file_path", "session_id"
        )
    ) == [
        (SEPTEMBER, "a", "changed", '{"x":1,"y":"é"}', '{"x":2,"y":"é"}'),
        (SEPTEMBER, "new", "added", None, "null"),
        (SEPTEMBER, "old", "removed", "null", None),
    ]


def test_key_diff_matches_brute_force_on_sample_data(spark):
    def parse_entries(text):
        document = json.loads(text, parse_constant=lambda _: None, parse_int=float)
        return {
            (key, json.dumps(value, sort_keys=True)) for key, value in document.items()
        }

    files_df = read_table(spark, sample_data_dir("sf0.01"), "layer_files")
    versions = collect_tuples(
        accepted(parse_files(files_df)), "file_path", "scanned_at", "file_text"
    )
    expected = {
        (path, scanned_at, key)
        for path, history in groupby(versions, lambda version: version[0])
        for (*_, previous_text), (_, scanned_at, text) in pairwise(history)
        for key, _ in parse_entries(previous_text) ^ parse_entries(text)
    }
    assert expected and collect_tuples(
        audit.diff_top_level_keys(files_df), "file_path", "scanned_at", "meta_key"
    ) == sorted(expected)


def test_missing_csv_values_are_not_counted_as_errors(spark):
    lines = ["header", "t,1,2,3,G,ON,,\\N", "t,nan,2.5", "t,1,2,3,G,ON,4,x,surplus"]
    upload = ("session_20250101_000000", "pince1_data.csv", JUNE, "\n".join(lines))
    files_df = make_input_df(spark, "raw_session_files", [upload])
    assert collect_tuples(profile_csv_errors(Uploads(files_df)).drop("session_id")) == [
        ("pince1_data", 3, 1, 1, 2, 3)
    ]


def test_costs_use_rate_effective_on_session_date(spark):
    docs = [
        (
            "op",
            extracted_at,
            json.dumps({"username": "ana", "cost_profile": {"hourly_cost": rate}}),
        )
        for extracted_at, rate in zip(SCANS, [10, 10, 20, 10])
    ]
    versions_df = build_operator_versions(make_input_df(spark, "operator_docs", docs))
    assert collect_tuples(
        versions_df, "version", "hourly_cost", "valid_from", "valid_to"
    ) == [
        (1, 10, JUNE, AUGUST),
        (2, 20, AUGUST, SEPTEMBER),
        (3, 10, SEPTEMBER, None),
    ]
    days = [
        date(2025, 5, 9),
        date(2025, 8, 1),
        date(2025, 8, 31),
        date(2025, 9, 1),
        None,
    ]
    rows = [(operator, day, 1.0) for day in days for operator in ("ANA", "unknown")]
    sessions_df = create_local_df(
        spark, rows, "operator string, session_date date, raw_hours double"
    )
    assert collect_tuples(
        restate_costs(sessions_df, versions_df),
        "month",
        "sessions",
        "cost_then",
        "cost_at_current_rate",
    ) == [
        ("2025-05", 1, 10.0, 10.0),
        ("2025-08", 2, 40.0, 20.0),
        ("2025-09", 1, 10.0, 10.0),
    ]


def test_back_to_back_captures_are_not_double_bookings(spark):
    captures = [
        ("ana", 10.0, 10.0),
        ("ANA", 8.0, 3.0),
        ("bo", 10.0, 10.0),
        ("bo", 20.0, 10.0),
        *[(None, 9.0, 9.0)] * 2,
    ]
    captures += [
        ("cy", 10.0, 10.0),
        ("cy", 20.0, 10.0),
        ("cy", 18.0, 3.0),
        ("cy", 12.0, 0.0),
    ]
    reports_df = create_local_df(
        spark, captures, "operator_code string, ts_stop double, duration_s double"
    )
    assert collect_tuples(find_double_bookings(reports_df)) == [
        ("ANA", 0, 10_000, 2, 13_000, 3_000),
        ("CY", 10_000, 20_000, 2, 13_000, 3_000),
    ]
