"""Tests comparing approximate aggregates with exact results."""

import math

import pytest

from riglake.plans import feeds, marts, samples
from riglake.plans.definitions import SqlDefinitions
from tests.support import run_sql, sample_data_dir, collect_tuples

SCALES = ["sf0.001", "sf0.1"]


def query_exact_rows(data_dir, statement, **definitions):
    subqueries = {
        alias: f"({SqlDefinitions().statement(name)})"
        for alias, name in definitions.items()
    }
    return run_sql(data_dir, statement.format(**subqueries))[1]


def assert_rank_close(estimates, probabilities, sorted_values):
    """Assert that the quantile estimates are ordered and each has a rank error of at most 0.5%."""

    def get_value_at_rank(rank):
        return sorted_values[min(max(rank, 1), len(sorted_values)) - 1]

    assert list(estimates) == sorted(estimates)
    for estimate, p in zip(estimates, probabilities, strict=True):
        min_rank = math.floor((p - 0.005) * len(sorted_values))
        max_rank = math.ceil((p + 0.005) * len(sorted_values) + 1)
        assert get_value_at_rank(min_rank) <= estimate <= get_value_at_rank(max_rank)


def assert_count_close(estimate, exact_count):
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@pytest.mark.parametrize("scale", SCALES)
def test_gripper_quantiles(spark, scale):
    statement = "SELECT pince_id, list_sort(list(ouverture_mm)) FROM {rows} WHERE isfinite(ouverture_mm) GROUP BY 1"
    openings = dict(
        query_exact_rows(sample_data_dir(scale), statement, rows="gripper_samples")
    )
    result = collect_tuples(
        samples.approx_gripper_quantiles(spark, sample_data_dir(scale))
    )
    assert len(result) == len(openings)
    for device, count, *estimates in result:
        assert count == len(openings[device])
        assert_rank_close(estimates, [0.05, 0.5, 0.95], openings[device])


@pytest.mark.parametrize("scale", SCALES)
def test_sync_latency(spark, scale):
    statement = """SELECT layer, list_sort(list((epoch_us(synced_at) - epoch_us(end_time)) / 6e7))
                   FROM {rows} WHERE end_time IS NOT NULL GROUP BY 1"""
    latencies = dict(
        query_exact_rows(sample_data_dir(scale), statement, rows="catalog_sessions")
    )
    result = collect_tuples(marts.approx_sync_latency(spark, sample_data_dir(scale)))
    assert len(result) == len(latencies)
    for layer, count, *estimates, max_latency in result:
        assert (count, max_latency) == (len(latencies[layer]), latencies[layer][-1])
        assert_rank_close(estimates, [0.5, 0.9, 0.99], latencies[layer])


@pytest.mark.parametrize("scale", SCALES)
def test_feed_distincts(spark, scale):
    expected = sorted(
        query_exact_rows(
            sample_data_dir(scale), "FROM {rows}", rows="exact_feed_distincts"
        )
    )
    result = collect_tuples(feeds.approx_feed_distincts(spark, sample_data_dir(scale)))
    for approx_row, exact_row in zip(result, expected, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert_count_close(approx_row[2], exact_row[2])
        assert_count_close(approx_row[3], exact_row[3])
