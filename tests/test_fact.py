"""Tests for session fact tables built directly from scans and extracts. Malformed files are synthetic."""

import json
import re

import pytest

from riglake.catalog import tables
from riglake.plans import marts
from tests.support import physical_plan, collect_tuples, utc, write_tables

JULY, AUGUST = utc(2025, 7, 1), utc(2025, 8, 1)


def make_metadata_file(layer, session_id, scanned_at, mtime, cameras="", trackers=""):
    """Build a metadata file row with one device per character in `cameras` and `trackers`."""
    document = {
        "cameras": {key: {} for key in cameras},
        "trackers": {key: {} for key in trackers},
    }
    return (
        f"/{layer}/{session_id}/metadata.json",
        layer,
        scanned_at,
        mtime,
        json.dumps(document),
    )


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path,
        layer_files=[
            make_metadata_file("gold", "a", JULY, 1.0, cameras="01", trackers="0"),
            make_metadata_file("gold", "a", AUGUST, 2.0, cameras="12"),
            make_metadata_file("bronze", "a", AUGUST, 9.0, cameras="7"),
            *[make_metadata_file("bronze", "a", JULY, 9.0, cameras="7")] * 2,
            make_metadata_file(None, "a", JULY, None),
            make_metadata_file("Gold", "b", JULY, 1.0, trackers="01"),
            make_metadata_file("cold.tape", "b", AUGUST, 2.0),
            ("/gold/b/metadata.json", "gold", JULY, 3.0, "{"),
            ("/silver/c/metadata.json", "silver", JULY, 3.0, None),
            make_metadata_file("gold", "in_no_feed", JULY, 1.0),
        ],
        kafka_session_docs=[
            (session_id, JULY, "{}") for session_id in ("a", "a", "b", "c", None)
        ],
    )


def get_session_shuffle_keys(fact_df):
    """Return the partitioning keys of each shuffle whose keys include session_id."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?session_id.*?)\)", physical_plan(fact_df)
    )
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def collect_session_copies(fact_df):
    return collect_tuples(
        fact_df, "session_id", "layer", "synced_at", "cameras_count", "trackers_count"
    )


def test_files_are_partially_aggregated_shuffled_once_and_hash_joined(spark, data_dir):
    fact_df = marts.fact_capture_sessions(spark, data_dir)
    assert get_session_shuffle_keys(fact_df) == [["session_id"]] * 2
    assert re.search(
        r"Exchange hashpartitioning\(session_id.*\n.*partial_max_by",
        physical_plan(fact_df),
    )
    assert re.search(
        r"ShuffledHashJoin \[session_id.* BuildLeft", physical_plan(fact_df)
    )


@pytest.mark.parametrize("pivoted_layers", [2, 16])
def test_latest_file_and_device_counts_are_resolved_per_layer(
    spark, data_dir, monkeypatch, pivoted_layers
):
    monkeypatch.setattr(tables, "MAX_PIVOTED_LAYERS", pivoted_layers)
    assert collect_session_copies(marts.fact_capture_sessions(spark, data_dir)) == [
        ("a", "bronze", JULY, 1, 0),
        ("a", "gold", AUGUST, 3, 1),
        ("a", None, JULY, 0, 0),
        ("b", "Gold", JULY, 0, 2),
        ("b", "cold.tape", AUGUST, 0, 0),
        ("c", None, None, None, None),
        (None, None, None, None, None),
    ]


def test_sessions_are_retained_without_scanned_files(spark, tmp_path):
    data_dir = write_tables(tmp_path, kafka_session_docs=[("a", JULY, "{}")])
    assert collect_session_copies(marts.fact_capture_sessions(spark, data_dir)) == [
        ("a", None, None, None, None)
    ]


def test_best_layer_is_selected_without_extra_shuffle(spark, data_dir):
    fact_df = marts.fact_best_layer(spark, data_dir)
    assert get_session_shuffle_keys(fact_df) == [["session_id"]] * 2
    assert collect_session_copies(fact_df) == [
        ("a", "gold", AUGUST, 3, 1),
        ("b", "Gold", JULY, 0, 2),
        ("c", None, None, None, None),
        (None, None, None, None, None),
    ]
