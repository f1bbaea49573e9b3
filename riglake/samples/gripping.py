"""Gripper analytics: grasp detection, opening quantiles, clock drift and alignment with tracker frames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, trim, upper, when, zeroifnull

from riglake.functions.numbers import (
    finite_or_null,
    is_finite,
    approx_quantiles,
    seconds_between_nanos,
)
from riglake.operators.asof import asof_join
from riglake.operators.rows import union_all, union_tagged
from riglake.operators.sequences import Point, StepMeasure, find_runs, summarise_steps
from riglake.samples.chunks import sequence_by_time

# As-of join tolerance: older gripper readings are too stale to match a tracker frame.
MAX_READING_AGE_NS = 500_000_000


def detect_grasps(grippers: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per run of timestamps where a gripper's switch is on, with release time and minimum opening."""
    switch = upper(trim("sw"))
    is_on = col("switch") == "ON"
    switch_states = (
        union_tagged(grippers, "table_name")
        .withColumn("switch", switch)
        .filter(col("timestamp_ns").isNotNull() & col("switch").isin("ON", "OFF"))
        .groupBy("table_name", "session_id", "timestamp_ns")
        .agg(
            bool_or(is_on).alias("on"),
            F.min(when(is_on, finite_or_null("ouverture_mm"))).alias("opening"),
        )
    )
    return find_runs(
        switch_states,
        sequence_by_time("table_name", "session_id"),
        "on",
        {"opening": F.min},
    ).select(
        "table_name",
        "session_id",
        col("run_no").alias("grasp_no"),
        col("first_position").alias("start_ns"),
        col("next_position").alias("release_ns"),
        col("points").alias("instants"),
        col("opening").alias("min_opening_mm"),
    )


def align_with_frames(
    tracker: DataFrame,
    grippers: Mapping[str, DataFrame],
    max_age_ns: int = MAX_READING_AGE_NS,
) -> DataFrame:
    """As-of join tracker timestamps to the time and opening of each gripper's latest reading within ``max_age_ns``."""
    spec = sequence_by_time("session_id")

    def group_by_timestamp(df: DataFrame) -> GroupedData:
        return df.dropna(subset=spec.position).groupBy(*spec.keys, spec.position)

    frames = group_by_timestamp(tracker).agg(
        F.min("frame_number").alias("frame_number")
    )
    readings = {
        table.removesuffix("_data"): group_by_timestamp(
            df.filter(is_finite("ouverture_mm"))
        ).agg(F.max("ouverture_mm").alias("opening"))
        for table, df in grippers.items()
    }
    reading_columns = (
        col(gripper)[field].alias(f"{gripper}_{unit}")
        for gripper in readings
        for field, unit in (("timestamp_ns", "ns"), ("opening", "mm"))
    )
    return asof_join(frames, readings, spec, max_age_ns).select(
        *frames.columns, *reading_columns
    )


def compute_clock_drift(grippers: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the per-session drift of each gripper's clock (its chart's x axis) from the recorder's clock.

    A decrease in ``t_ms`` counts as a restart. Over all other steps, ``compared_s`` is the recorder's elapsed time
    and ``drift_ms`` is the gripper's elapsed time minus the recorder's.
    """

    def gripper_delta_ms(prev: Point, curr: Point) -> Column:
        return curr["t_ms"].cast("double") - prev["t_ms"]

    def recorder_delta_s(prev: Point, curr: Point) -> Column:
        elapsed = seconds_between_nanos(prev["timestamp_ns"], curr["timestamp_ns"])
        return when(gripper_delta_ms(prev, curr) >= 0, elapsed)

    clock_readings = (
        union_tagged(grippers, "table_name")
        .dropna(subset=["timestamp_ns", "t_ms"])
        .groupBy("table_name", "session_id", "timestamp_ns")
        .agg(F.min("t_ms").alias("t_ms"))
    )
    measures = {
        "restarts": StepMeasure(
            F.sum, lambda *step: (gripper_delta_ms(*step) < 0).cast("int")
        ),
        "compared_s": StepMeasure(F.sum, recorder_delta_s),
        "drift_ms": StepMeasure(
            F.sum,
            lambda *step: gripper_delta_ms(*step) - 1000 * recorder_delta_s(*step),
        ),
    }
    return summarise_steps(
        clock_readings, sequence_by_time("table_name", "session_id"), measures
    ).select(
        "table_name",
        "session_id",
        col("points").alias("instants"),
        zeroifnull("restarts").alias("restarts"),
        "compared_s",
        "drift_ms",
    )


def estimate_opening_quantiles(grippers: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each device's opening across all sessions."""
    quantiles = {"p05_mm": 0.05, "p50_mm": 0.5, "p95_mm": 0.95}
    return (
        union_all(grippers.values())
        .filter(is_finite("ouverture_mm"))
        .groupBy("pince_id")
        .agg(count("*").alias("samples"), *approx_quantiles("ouverture_mm", quantiles))
    )
