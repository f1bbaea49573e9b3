"""Tests for generic operators against brute-force results. Small chunks make most steps cross a chunk boundary."""

import random
import re
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from riglake.operators.asof import asof_join
from riglake.operators.components import connected_components
from riglake.operators.numbering import with_row_number
from riglake.operators.paging import Page, take_pages
from riglake.operators.rows import join_lookup, create_local_df
from riglake.operators.sequences import (
    SequenceSpec,
    StepMeasure,
    find_runs,
    merge_intervals,
    summarise_steps,
)
from tests.support import physical_plan, collect_dicts, collect_tuples

WIDTHS = [1, 7, 1000]


def random_sequences(seed):
    """Generate sorted (position, value) points for each key, heavily skewed towards the first key."""
    rng = random.Random(seed)
    return {
        key: [
            (position, rng.randrange(10))
            for position in sorted(rng.sample(range(-150, 150), size))
        ]
        for key, size in {"hot": 200, "sparse": 12, "pair": 2, "single": 1}.items()
    }


def make_sequences_df(spark, sequences):
    rows = [
        (key, *point) for key, points in sequences.items() for point in reversed(points)
    ]
    return create_local_df(spark, rows, "key string, at bigint, value int")


@pytest.mark.parametrize("width", WIDTHS)
def test_summarise_steps_matches_brute_force(spark, width):
    sequences = random_sequences(width)
    measures = {
        "climb": StepMeasure(
            F.sum, lambda prev, curr: F.abs(curr["value"] - prev["value"])
        ),
        "stride": StepMeasure(F.max, lambda prev, curr: curr["at"] - prev["at"]),
    }
    expected = []
    for key, points in sequences.items():
        steps = list(pairwise(points))
        total_abs_change = sum(abs(b[1] - a[1]) for a, b in steps) if steps else None
        max_gap = max((b[0] - a[0] for a, b in steps), default=None)
        expected.append(
            (key, len(points), points[0][0], points[-1][0], total_abs_change, max_gap)
        )
    summary_df = summarise_steps(
        make_sequences_df(spark, sequences),
        SequenceSpec(("key",), "at", width),
        measures,
    )
    assert collect_tuples(summary_df) == sorted(expected)


@pytest.mark.parametrize("width", WIDTHS)
@pytest.mark.parametrize("threshold", [0, 2, 6])
def test_find_runs_matches_brute_force(spark, width, threshold):
    sequences = random_sequences(width)
    expected = []
    for key, points in sequences.items():
        runs = [
            list(run)
            for flagged, run in groupby(points, lambda point: point[1] >= threshold)
            if flagged
        ]
        for run_no, run in enumerate(runs, 1):
            next_pos = min((pos for pos, _ in points if pos > run[-1][0]), default=None)
            expected.append(
                (
                    key,
                    run_no,
                    run[0][0],
                    run[-1][0],
                    next_pos,
                    len(run),
                    sum(value for _, value in run),
                )
            )
    df = make_sequences_df(spark, sequences).withColumn(
        "high", col("value") >= threshold
    )
    assert collect_tuples(
        find_runs(df, SequenceSpec(("key",), "at", width), "high", {"value": F.sum})
    ) == sorted(expected)


@pytest.mark.parametrize("width", WIDTHS)
def test_merge_intervals_matches_brute_force(spark, width):
    rng, max_gap = random.Random(width), 5
    starts = [rng.randrange(-600, 600) for _ in range(120)]
    intervals = [
        (rng.choice("ab"), pos, pos + rng.choice([0, 1, 3, 8, 70])) for pos in starts
    ] * 2
    blocks = []
    for key, start, end in sorted(intervals):
        if (
            not blocks
            or blocks[-1]["key"] != key
            or start > blocks[-1]["end"] + max_gap
        ):
            blocks.append(
                {
                    "key": key,
                    "start": start,
                    "end": end,
                    "lengths": [],
                    "covered": set(),
                }
            )
        blocks[-1]["end"] = max(blocks[-1]["end"], end)
        blocks[-1]["lengths"].append(end - start)
        blocks[-1]["covered"] |= set(range(start, end))
    intervals_df = create_local_df(
        spark, intervals, "key string, start bigint, end bigint"
    )
    merged_df = merge_intervals(
        intervals_df, ["key"], "start", "end", max_gap=max_gap, width=width
    )
    assert collect_tuples(merged_df) == [
        (
            b["key"],
            b["start"],
            b["end"],
            len(b["lengths"]),
            len(b["covered"]),
            sum(b["lengths"]),
        )
        for b in blocks
    ]


@pytest.mark.parametrize(("width", "tolerance"), [(1, 0), (4, 4), (7, 3), (1000, 20)])
def test_asof_join_matches_brute_force(spark, width, tolerance):
    left = random_sequences(1)
    right = random_sequences(2)
    right["hot"] = right["hot"][::4]
    expected = [
        (
            key,
            pos,
            *max(
                (point for point in right[key] if 0 <= pos - point[0] <= tolerance),
                default=(None, None),
            ),
        )
        for key, points in left.items()
        for pos, _ in points
    ]
    spec = SequenceSpec(("key",), "at", width)
    joined_df = asof_join(
        make_sequences_df(spark, left),
        {"latest": make_sequences_df(spark, right)},
        spec,
        tolerance,
    )
    flattened_df = joined_df.select(
        "key", "at", col("latest.at").alias("read_at"), "latest.value"
    )
    assert collect_tuples(flattened_df) == sorted(expected)


def test_asof_join_rejects_tolerance_greater_than_chunk_width(spark):
    df = make_sequences_df(spark, random_sequences(0))
    with pytest.raises(ValueError, match="tolerance"):
        asof_join(df, {"latest": df}, SequenceSpec(("key",), "at", 5), 6)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(450, leaf) for leaf in range(400, 500)]
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    edges = path_edges + star_edges + random_edges + random_edges

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_tuples(
            connected_components(
                create_local_df(spark, edges, "a int, b int"), "a", "b"
            )
        )
        == expected
    )


def test_join_lookup_uses_skew_join_when_lookup_cannot_be_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = session.range(60_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert sum(row["count"] for row in joined_df.collect()) == 20_000**2 + 40_000
    assert "skew=true" in physical_plan(joined_df)


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(5000, numPartitions=5).select(
        (col("id") * 7919 % 1000).alias("value")
    )
    numbered = collect_dicts(
        with_row_number(df, [desc("value")], "place").orderBy("place")
    )
    assert [row["place"] for row in numbered] == list(range(1, 5001))
    assert [row["value"] for row in numbered] == sorted(
        (row["value"] for row in numbered), reverse=True
    )


@pytest.mark.parametrize("bin_rows", [10, 10_000])
def test_pagination_clamps_bounds_and_is_independent_of_bin_size(spark, bin_rows):
    requests = {
        "wide": Page(-3, 500),
        "narrow": Page(7, 0),
        "short": Page(240),
        "beyond": Page(900),
    }
    pages_df = take_pages(
        spark.range(1, 251, numPartitions=4), ["id"], requests, bin_rows
    )
    expected = {"wide": range(1, 101), "narrow": [8], "short": range(241, 251)}
    assert collect_tuples(pages_df) == sorted(
        (name, row, row) for name, rows in expected.items() for row in rows
    )


@pytest.mark.parametrize("bin_rows", WIDTHS)
def test_pagination_handles_ties_gaps_and_null_sort_keys(spark, bin_rows):
    rng = random.Random(bin_rows)
    rows = [
        (rng.choice([None, 5, 2**62 + i, rng.randrange(-90, 90)]), i % 9)
        for i in range(700)
    ]
    requests = {
        f"at {offset}": Page(offset, rng.choice([1, 30, None]))
        for offset in range(0, 760, 37)
    }
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    expected = [
        (name, row_no, *row)
        for name, page in sorted(requests.items())
        for row_no, row in enumerate(sorted_rows, 1)
        if page.first_row <= row_no <= page.last_row
    ]
    df = create_local_df(spark, rows, "counter bigint, value int")
    assert collect_tuples(take_pages(df, df.columns, requests, bin_rows)) == expected


def test_deep_pagination_pushes_down_range_filter(spark, tmp_path):
    spark.range(1_000_000).write.parquet(str(tmp_path / "numbers"))
    page_df = take_pages(
        spark.read.parquet(str(tmp_path / "numbers")),
        ["id"],
        {"deep": Page(900_000, 2)},
        500,
    )
    assert collect_tuples(page_df, "row_no", "id") == [
        (900_001, 900_000),
        (900_002, 900_001),
    ]
    assert "GreaterThanOrEqual(id,900000), LessThanOrEqual(id,900999)" in physical_plan(
        page_df
    )


@pytest.mark.parametrize(
    "clock, label, expected",
    [
        ("id", "'a'", [(150_000, "a"), (150_001, "a")]),
        ("7", "string(id + 500000)", [(7, "650000"), (7, "650001")]),
        ("7", "if(id <= 150000, 'a', 'b')", [(7, "a"), (7, "b")]),
    ],
    ids=["no counter", "stuck clock", "equal rows"],
)
def test_deep_pagination_with_null_counters_avoids_global_sort(
    spark, clock, label, expected
):
    df = spark.range(200_000).selectExpr(
        "int(NULL) AS counter", f"{clock} AS clock", f"{label} AS label"
    )
    page_df = take_pages(df, df.columns, {"deep": Page(150_000, 2)}, bin_rows=1000)
    assert collect_tuples(page_df, "row_no", "clock", "label") == [
        (150_001, *expected[0]),
        (150_002, *expected[1]),
    ]
    assert (
        0
        < max(
            map(
                int,
                re.findall(
                    r"TakeOrderedAndProject\(limit=(\d+)", physical_plan(page_df)
                ),
            )
        )
        <= 1002
    )
    assert (
        "rangepartitioning" not in physical_plan(page_df) and not page_df.inputFiles()
    )
