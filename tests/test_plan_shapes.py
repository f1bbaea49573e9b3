"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from riglake.plans import named_queries
from tests.support import physical_plan, sample_data_dir


@pytest.fixture
def plan_of(spark):
    return lambda name: physical_plan(
        named_queries()[name](spark, sample_data_dir("sf0.001"))
    )


@pytest.mark.parametrize(
    "name", ["discover_metadata_counts", "folder_tree_totals", "raw_session_folders"]
)
def test_listings_do_not_read_file_content(plan_of, name):
    assert "file_text" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "session_detail",
        "tracker_page",
        "tracker_mean_position",
        "session_metadata_lookup",
    ],
)
def test_session_filter_is_pushed_down_to_every_scan(plan_of, name):
    pushed_filters = re.findall(r"PushedFilters: (.*?), ReadSchema", plan_of(name))
    assert pushed_filters and all(
        "session_20250414_060000" in scan_filters for scan_filters in pushed_filters
    )


@pytest.mark.parametrize(
    "name",
    [
        "operator_activity_daily",
        "session_coverage",
        "sync_run_counts",
        "metadata_leaves",
        "sessions_full",
        "fact_capture_sessions",
    ],
)
def test_each_document_is_parsed_once(plan_of, name):
    plan = plan_of(name)
    scanned_tables = re.findall(
        r"(\w+)\.parquet\].*ReadSchema: .*(?:file_text|doc):string", plan
    )
    assert len(scanned_tables) == len(set(scanned_tables)) == plan.count("from_json(")


def test_rollup_prunes_unused_columns(plan_of):
    plan = plan_of("rig_activity_daily")
    assert not any(
        unused in plan
        for unused in ("$.cameras", "$.start_time", "raw_doc", "metadata_json")
    )


def test_deduplication_applies_partial_window_group_limit(plan_of):
    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", plan_of("session_feed_union")))
        == 2
    )


def test_session_feeds_share_one_shuffle_with_map_side_deduplication(plan_of):
    plan = plan_of("session_feed_dedup")
    assert (
        plan.count("Exchange")
        == len(re.findall(r"WindowGroupLimit .* Partial", plan))
        == 1
    )


@pytest.mark.parametrize(
    "name", ["tracker_motion", "tracker_frame_gaps", "tracker_gripper_asof"]
)
def test_sample_windows_are_partitioned_by_chunk(plan_of, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe", plan_of(name)
    )
    assert windows and all("_chunk" in window for window in windows)


@pytest.mark.parametrize("name", ["tracker_page", "metadata_search_top20"])
def test_ordered_limit_uses_top_k(plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(name)


@pytest.mark.parametrize(
    "name", ["tracker_poses", "chart_series", "metadata_leaves", "metadata_keys_search"]
)
def test_reshaping_does_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "fact_capture_sessions",
        "rig_activity_daily",
        "feed_reconciliation",
        "duration_crosscheck",
    ],
)
def test_only_staff_table_is_broadcast_even_with_small_inputs(spark, name):
    result_df = named_queries()[name](spark, sample_data_dir("sf0.001"))
    result_df.collect()
    assert all(
        "username" in join
        for join in re.findall(r"BroadcastHashJoin .*", physical_plan(result_df))
    )
