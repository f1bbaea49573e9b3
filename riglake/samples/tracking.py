"""Data quality and motion metrics for tracker recordings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_get,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    inline_outer,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from riglake.functions import bits
from riglake.functions.names import highest_layer_first
from riglake.functions.numbers import (
    is_finite,
    seconds_between_nanos,
    squared_norm,
    sum_or_zero,
)
from riglake.operators.rows import first_per_key, join_large
from riglake.operators.sequences import Point, StepMeasure, find_runs, summarise_steps
from riglake.samples.chunks import sequence_by_frame, sequence_by_time
from riglake.samples.series import tracker_pose_columns
from riglake.schemas import AXES, LAYERS, QUATERNION, TRACKER_NUMBERS, position_columns
from riglake.scratch import materialize

# A quaternion is a valid rotation if its norm is within these bounds.
UNIT_NORM_BOUNDS = (0.99, 1.01)


def _build_frame_bitmaps(tracker: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate frame numbers into a ``frames`` bitmask per session and ``word`` (null for unnumbered frames)."""
    frame = col("frame_number")
    return tracker.groupBy(
        "session_id", bits.bitmap_word_start(frame).alias("word")
    ).agg(bits.bitmask_agg(frame).alias("frames"), *extra_aggs)


def detect_frame_gaps(tracker: DataFrame) -> DataFrame:
    """Report duplicate, unnumbered and missing frames and the longest pause between samples, per session."""
    bitmaps = materialize(_build_frame_bitmaps(tracker, count("*").alias("row_count")))
    totals = bitmaps.groupBy("session_id").agg(
        F.sum("row_count").alias("row_count"),
        sum_or_zero(when(isnull("word"), col("row_count"))).alias("unnumbered"),
        F.sum(bit_count("frames")).alias("frames"),
    )
    return (
        totals.withColumn(
            "repeated", col("row_count") - col("unnumbered") - col("frames")
        )
        .join(_find_range_gaps(bitmaps), "session_id", "left")
        .fillna(0)
        .join(_find_longest_pauses(tracker), "session_id", "left")
    )


def _find_range_gaps(bitmaps: DataFrame) -> DataFrame:
    """Summarise the gaps between ranges of consecutive frames in each session."""

    def gap_size(prev: Point, curr: Point) -> Column:
        return curr["frame_number"].cast("bigint") - prev["last_frame"] - 1

    word, frame_mask = col("word"), col("frames")
    bounds = arrays_zip(
        *(
            bits.decode_bitmask(word, fn(frame_mask))
            for fn in (bits.range_starts, bits.range_ends)
        )
    )
    ranges = bitmaps.select(
        "session_id", inline(bounds).alias("frame_number", "last_frame")
    )
    measures = {
        "gaps": StepMeasure(F.sum, lambda *step: (gap_size(*step) > 0).cast("int")),
        "missing_frames": StepMeasure(F.sum, gap_size),
        "longest_gap": StepMeasure(F.max, gap_size),
    }
    return summarise_steps(ranges, sequence_by_frame("session_id"), measures).select(
        "session_id", *measures
    )


def _find_longest_pauses(tracker: DataFrame) -> DataFrame:
    def interval_ns(prev: Point, curr: Point) -> Column:
        return try_subtract(curr["timestamp_ns"], prev["timestamp_ns"])

    timestamps = tracker.select("session_id", "timestamp_ns").dropna().distinct()
    measures = {"longest_pause_ns": StepMeasure(F.max, interval_ns)}
    return summarise_steps(timestamps, sequence_by_time("session_id"), measures).select(
        "session_id", *measures
    )


def detect_dropouts(tracker: DataFrame) -> DataFrame:
    """Find runs of frames in which a tracker has no finite position, and flag whether it recovered.

    Only the first of a range of consecutive valid frames can end a dropout, so the rest are not exploded into rows.
    """

    def valid_frames_agg(number: int) -> Column:
        mask = bits.bitmask_agg(
            when(is_finite(*position_columns(number)), col("frame_number"))
        )
        return struct(lit(number).alias("tracker_num"), mask.alias("located"))

    word, valid_mask = col("word"), col("located")
    candidate_mask = (
        col("frames").bitwiseXOR(valid_mask).bitwiseOR(bits.range_starts(valid_mask))
    )
    frames = (
        _build_frame_bitmaps(
            tracker, array(*map(valid_frames_agg, TRACKER_NUMBERS)).alias("trackers")
        )
        .select("*", inline_outer("trackers"))
        .withColumn("frame_number", explode(bits.decode_bitmask(word, candidate_mask)))
        .withColumn("lost", bit_get(valid_mask, col("frame_number") - word) == 0)
    )
    runs = find_runs(frames, sequence_by_frame("session_id", "tracker_num"), "lost")
    return runs.select(
        "session_id",
        "tracker_num",
        col("first_position").alias("first_frame"),
        col("last_position").alias("last_frame"),
        col("points").alias("lost_frames"),
        col("next_position").isNotNull().alias("recovered"),
    )


def compute_motion_stats(tracker: DataFrame) -> DataFrame:
    """Compute path length and speed per session and tracker, keeping the smallest (x, y, z) per timestamp."""

    def distance(prev: Point, curr: Point) -> Column:
        return sqrt(squared_norm(curr[axis] - prev[axis] for axis in AXES))

    def speed(prev: Point, curr: Point) -> Column:
        return distance(prev, curr) / seconds_between_nanos(
            prev["timestamp_ns"], curr["timestamp_ns"]
        )

    def min_position_agg(number: int) -> Column:
        position = [
            col(name).alias(axis)
            for name, axis in zip(position_columns(number), AXES, strict=True)
        ]
        return F.min(
            when(
                is_finite(*position),
                struct(*position, lit(number).alias("tracker_num")),
            )
        )

    points = (
        tracker.dropna(subset="timestamp_ns")
        .groupBy("session_id", "timestamp_ns")
        .agg(array(*map(min_position_agg, TRACKER_NUMBERS)).alias("trackers"))
        .select("session_id", "timestamp_ns", inline_outer("trackers"))
        .dropna(subset="tracker_num")
    )
    path_stats = summarise_steps(
        points,
        sequence_by_time("session_id", "tracker_num"),
        {
            "path_m": StepMeasure(F.sum, distance),
            "max_speed": StepMeasure(F.max, speed),
        },
    )
    elapsed = seconds_between_nanos(col("first_position"), col("last_position"))
    return path_stats.select(
        "session_id",
        "tracker_num",
        "points",
        zeroifnull("path_m").alias("path_m"),
        elapsed.alias("elapsed_s"),
        try_divide("path_m", elapsed).alias("mean_speed"),
        "max_speed",
    )


def compute_device_health(tracker: DataFrame, catalog_trackers: DataFrame) -> DataFrame:
    """Count lost positions and invalid rotations per tracker serial. Samples are aggregated before the join."""

    def health_counts_agg(number: int) -> Column:
        rotation = [tracker_pose_columns(number)[component] for component in QUATERNION]
        is_invalid_rotation = is_finite(*rotation) & ~sqrt(
            squared_norm(rotation)
        ).between(*UNIT_NORM_BOUNDS)
        return struct(
            lit(str(number)).alias("tracker_key"),
            count("*").alias("samples"),
            count_if(~is_finite(*position_columns(number))).alias("lost"),
            count_if(is_invalid_rotation).alias("bad_rotations"),
        )

    join_keys = ["session_id", "tracker_key"]
    tracker_counts = (
        tracker.groupBy("session_id")
        .agg(array(*map(health_counts_agg, TRACKER_NUMBERS)).alias("slots"))
        .select("session_id", inline_outer("slots"))
    )
    trackers_with_serial = catalog_trackers.filter(
        col("layer").isin(*LAYERS) & (col("serial") != "")
    )
    serials = first_per_key(
        trackers_with_serial, join_keys, highest_layer_first()
    ).select(*join_keys, "serial")
    return (
        join_large(tracker_counts, serials, join_keys, "left")
        .groupBy("serial")
        .agg(
            count_distinct("session_id").alias("sessions"),
            *(F.sum(name).alias(name) for name in ("samples", "lost", "bad_rotations")),
        )
        .withColumn("lost_rate", col("lost") / col("samples"))
    )
