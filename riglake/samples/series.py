"""Unpivot the wide sample tables to long format: one pose or chart value per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    inline_outer,
    lit,
    struct,
)

from riglake.functions.numbers import finite_or_null
from riglake.operators.rows import explode_variants, union_all
from riglake.schemas import (
    GRIPPER_TABLES,
    POSE,
    TRACKER_NUMBERS,
    TRACKER_TABLE,
    pose_column,
    position_columns,
)

POSE_CLOCKS = ("timestamp_text", "time_seconds", "frame_number")

# Chart definition per table: (x-axis column, series columns).
CHARTS = {
    TRACKER_TABLE: ("frame_number", position_columns(1)),
    **dict.fromkeys(GRIPPER_TABLES, ("t_ms", ["ouverture_mm", "angle_deg"])),
}

# Larger offsets from session start are treated as clock errors.
MAX_SESSION_SECONDS = 1e9


def tracker_pose_columns(tracker_number: int) -> dict[str, Column]:
    """Return one tracker's seven pose columns, keyed by component name."""
    return {
        component: col(pose_column(tracker_number, component)) for component in POSE
    }


def unpivot_poses(tracker: DataFrame) -> DataFrame:
    """Unpivot each frame into three rows, one per tracker pose."""
    time_columns = {name: col(name) for name in POSE_CLOCKS}
    poses = (
        {"tracker_num": lit(number), **time_columns, **tracker_pose_columns(number)}
        for number in TRACKER_NUMBERS
    )
    return tracker.select("session_id", explode_variants(poses))


def build_chart_points(samples: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the charted columns of each sample table into (series, x, y) rows."""

    def unpivot_table(table: str) -> DataFrame:
        x_col, series = CHARTS[table]
        points = (
            {"series": lit(name), "x": col(x_col).cast("bigint"), "y": col(name)}
            for name in series
        )
        return samples[table].select(
            "session_id", lit(table).alias("table_name"), explode_variants(points)
        )

    return union_all(map(unpivot_table, samples))


def downsample_chart_series(samples: Mapping[str, DataFrame]) -> DataFrame:
    """Downsample the chart series to one-second buckets with count, min, max and mean.

    Each table's series are aggregated before unpivoting to reduce shuffle size.
    """

    def downsample_table(table: str) -> DataFrame:
        series_stats = (
            struct(
                lit(name).alias("series"),
                count(finite_or_null(name)).alias("samples"),
                F.min(finite_or_null(name)).alias("y_min"),
                F.max(finite_or_null(name)).alias("y_max"),
                avg(finite_or_null(name)).alias("y_mean"),
            )
            for name in CHARTS[table][1]
        )
        return (
            samples[table]
            .filter(col("time_seconds").between(0, MAX_SESSION_SECONDS))
            .groupBy("session_id", floor("time_seconds").alias("second_no"))
            .agg(array(*series_stats).alias("figures"))
            .select(
                "session_id",
                lit(table).alias("table_name"),
                "second_no",
                inline_outer("figures"),
            )
        )

    return (
        union_all(map(downsample_table, samples))
        .filter(col("samples") > 0)
        .select(
            "session_id",
            "table_name",
            "series",
            "second_no",
            "samples",
            "y_min",
            "y_max",
            "y_mean",
        )
    )
