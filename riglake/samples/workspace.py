"""Approximate workspace coverage of the trackers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    struct,
    when,
    xxhash64,
)

from riglake.functions.numbers import SKETCH_LOG_SIZE, is_within
from riglake.operators.rows import join_large
from riglake.schemas import TRACKER_NUMBERS, position_columns

# Coordinates beyond this limit, in metres, are treated as tracking errors.
WORKSPACE_LIMIT_M = 1000
CELLS_PER_METRE = 100


def estimate_coverage(tracker: DataFrame, feed_sessions: DataFrame) -> DataFrame:
    """Count points and estimate the number of distinct grid cells visited per scenario and tracker.

    Each session is aggregated into three HyperLogLog sketches before the scenario join to avoid shuffling samples.
    """

    def coverage_agg(number: int) -> Column:
        position = position_columns(number)
        in_bounds = is_within(WORKSPACE_LIMIT_M, *position)
        cell_hash = when(
            in_bounds,
            xxhash64(*(floor(col(name) * CELLS_PER_METRE) for name in position)),
        )
        return struct(
            lit(number).alias("tracker_num"),
            count_if(in_bounds).alias("points"),
            hll_sketch_agg(cell_hash, SKETCH_LOG_SIZE).alias("cells"),
        )

    sketches = tracker.groupBy("session_id").agg(
        array(*map(coverage_agg, TRACKER_NUMBERS)).alias("trackers")
    )
    return (
        join_large(
            sketches,
            feed_sessions.select("session_id", "scenario"),
            ["session_id"],
            "left",
        )
        .select("scenario", inline_outer("trackers"))
        .filter(col("points") > 0)
        .groupBy("scenario", "tracker_num")
        .agg(
            F.sum("points").alias("points"),
            hll_sketch_estimate(hll_union_agg("cells")).alias("cells"),
        )
    )
