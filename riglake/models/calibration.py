"""Regress lever angle on opening for each gripper. A device whose fit differs from its peers' needs calibration."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
)

from riglake.functions.numbers import is_finite
from riglake.operators.rows import union_tagged

# A saturated sensor reports values far above the gripper's physical range.
MAX_OPENING_MM = 200
MIN_DISTINCT_OPENINGS = 10


def fit_calibration(grippers: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each device's least-squares fit and RMSE from moments aggregated in a single pass."""
    angle = col("angle_deg")
    opening = col("ouverture_mm")
    slope = regr_slope(angle, opening)
    squared_error = regr_syy(angle, opening) - slope * regr_sxy(angle, opening)
    return (
        union_tagged(grippers, "table_name")
        .filter(
            col("pince_id").isNotNull()
            & is_finite(angle)
            & opening.between(0, MAX_OPENING_MM)
        )
        .groupBy("table_name", "pince_id")
        .agg(
            count("*").alias("samples"),
            slope.alias("slope"),
            regr_intercept(angle, opening).alias("intercept"),
            sqrt(greatest(squared_error, lit(0.0)) / count("*")).alias("rmse"),
            count_distinct(opening).alias("openings"),
        )
        .filter(col("openings") >= MIN_DISTINCT_OPENINGS)
        .drop("openings")
    )
