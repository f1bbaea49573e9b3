"""Cluster a tracker's positions into workspace zones using k-means over all points.

Points are first aggregated into grid cells, which makes repeated k-means++ initializations cheap. The best result
is then refined with Lloyd iterations over the full dataset until it converges, usually in one or two passes.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    stddev_pop,
)

from riglake.functions.numbers import is_within, squared_norm
from riglake.operators.rows import create_local_df
from riglake.samples.workspace import WORKSPACE_LIMIT_M
from riglake.schemas import AXES, position_columns

Centroid = tuple[float, float, float]

# Grid cells on each side of the mean. Cells are 0.2 standard deviations wide at the centre and widen outwards.
_CELLS_PER_SIDE = 40
_NUM_INITIALIZATIONS = 16
# Centroids have converged when moving them to their cluster means would reduce the error by at most this fraction.
CONVERGENCE_TOLERANCE = 0.005

_ZONE_SCHEMA = (
    "zone int, x double, y double, z double, points bigint, squared_error double"
)


def fit_zones(
    tracker: DataFrame, num_zones: int = 8, tracker_number: int = 1, seed: int = 0
) -> DataFrame:
    """Return one row per zone, numbered in centroid order, with its point count and sum of squared errors.

    No zone is empty. Fewer than ``num_zones`` are returned only if there are fewer distinct points.
    """
    position_cols = position_columns(tracker_number)
    points = (
        tracker.filter(is_within(WORKSPACE_LIMIT_M, *position_cols))
        .select(*position_cols)
        .toDF(*AXES)
    )
    centroids = _init_centroids(points, num_zones, seed)
    cluster_stats = []
    while centroids:
        cluster_stats = _compute_cluster_stats(points, centroids)
        new_centroids = _update_centroids(centroids, cluster_stats, num_zones)
        if new_centroids == centroids:
            break
        centroids = new_centroids
    rows = [
        (zone.number, *centroids[zone.number - 1], zone.points, zone.error)
        for zone in cluster_stats
    ]
    return create_local_df(tracker.sparkSession, sorted(rows), _ZONE_SCHEMA)


def _init_centroids(points: DataFrame, num_zones: int, seed: int) -> list[Centroid]:
    """Return the best centroids from several k-means fits on a grid whose size is independent of the data."""
    axis_stats = points.agg(
        *(array(avg(axis), stddev_pop(axis)) for axis in AXES)
    ).first()
    if axis_stats[0][0] is None:
        return []
    indices = (
        F.round(5 * asinh((col(axis) - mean) / (std or 1)))
        for axis, (mean, std) in zip(AXES, axis_stats)
    )
    cell = array(
        *(
            greatest(least(index, lit(_CELLS_PER_SIDE)), lit(-_CELLS_PER_SIDE))
            for index in indices
        )
    )
    cells = sorted(
        points.groupBy(cell).agg(array(*map(avg, AXES)), count("*")).collect()
    )
    _, means, weights = map(np.array, zip(*cells))
    rng = np.random.default_rng(seed)
    _, centroids = min(
        _fit_weighted_kmeans(means, weights, num_zones, rng)
        for _ in range(_NUM_INITIALIZATIONS)
    )
    return sorted(set(map(tuple, centroids)))


def _fit_weighted_kmeans(
    means: np.ndarray, weights: np.ndarray, num_zones: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Run weighted k-means once and return the sum of squared errors and the centroids."""

    def compute_squared_distances() -> np.ndarray:
        return sum(
            (means[:, [axis]] - centroids[:, axis]) ** 2 for axis in range(len(AXES))
        )

    centroids, sampling_weights = means[:0], weights
    while len(centroids) < num_zones and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(means, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * compute_squared_distances().min(axis=1)
    error = math.inf
    while True:
        squared_distances = compute_squared_distances()
        previous_error = error
        error = weights @ squared_distances.min(axis=1)
        if error >= 0.9999 * previous_error:
            return error, centroids.tolist()
        cluster_weights = (
            squared_distances.argmin(axis=1) == np.arange(len(centroids))[:, None]
        ) * weights
        cluster_weights = cluster_weights[cluster_weights.any(axis=1)]
        centroids = cluster_weights @ means / cluster_weights.sum(axis=1, keepdims=True)


def _compute_cluster_stats(
    points: DataFrame, centroids: Sequence[Centroid]
) -> list[Row]:
    """Assign points to their nearest centroid in a single pass and return statistics for each non-empty cluster."""
    distance_cols = [f"to_{number}" for number in range(1, len(centroids) + 1)]
    distances_df = points.withColumns(
        {
            name: squared_norm(
                col(axis) - value for axis, value in zip(AXES, centroid, strict=True)
            )
            for name, centroid in zip(distance_cols, centroids, strict=True)
        }
    ).withColumn("error", array_min(array(*distance_cols)))
    return (
        distances_df.groupBy(
            array_position(array(*distance_cols), col("error")).alias("number")
        )
        .agg(
            count("*").alias("points"),
            F.sum("error").alias("error"),
            array(*(avg(axis) for axis in AXES)).alias("mean"),
            array(*(F.min(axis) for axis in AXES)).alias("low"),
            array(*(F.max(axis) for axis in AXES)).alias("high"),
            array(*(max_by(axis, "error") for axis in AXES)).alias("farthest"),
        )
        .collect()
    )


def _update_centroids(
    centroids: Sequence[Centroid], cluster_stats: Sequence[Row], num_zones: int
) -> list[Centroid]:
    """Return the next centroids in ascending order, unchanged if they have converged with none to add or drop."""

    def clamp_mean(zone: Row) -> Centroid:
        """Clamp the mean to the cluster bounds, since rounding error can shift the mean of identical points."""
        return tuple(
            min(max(value, low), high)
            for value, low, high in zip(zone.mean, zone.low, zone.high)
        )

    splittable = sorted(
        (zone for zone in cluster_stats if zone.low != zone.high),
        key=lambda zone: -zone.error,
    )
    added_centroids = [
        tuple(zone.farthest)
        for zone in splittable[: num_zones - len(cluster_stats)]
        if zone.error > 0
    ]
    gain = sum(
        zone.points * math.dist(centroids[zone.number - 1], clamp_mean(zone)) ** 2
        for zone in cluster_stats
    )
    is_complete = not added_centroids and len(cluster_stats) == len(centroids)
    if is_complete and gain <= CONVERGENCE_TOLERANCE * sum(
        zone.error for zone in cluster_stats
    ):
        return list(centroids)
    return sorted({*map(clamp_mean, cluster_stats), *added_centroids})
