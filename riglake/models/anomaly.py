"""Rank sessions by how far their motion deviates from their scenario's baseline."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    concat,
    count,
    desc,
    greatest,
    lit,
    log,
    lower,
    sqrt,
    stddev_pop,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from riglake.functions.numbers import is_finite, approx_quantiles
from riglake.functions.text import null_if_empty
from riglake.models.calibration import MAX_OPENING_MM
from riglake.operators.numbering import with_row_number
from riglake.operators.rows import (
    join_large,
    join_lookup,
    explode_variants,
    union_tagged,
)
from riglake.samples.tracking import compute_motion_stats
from riglake.scratch import Workspace

# Scenario baselines shrink towards the global baseline, which is weighted as this many sessions of the scenario.
PRIOR_SESSIONS = 2

_STANDARD_NORMAL_IQR = 1.349
# Features are logarithms or proportions, for which a spread below this floor is not meaningful.
_MIN_SPREAD = 0.05


def _log_scale(col_name: str) -> Column:
    return log(col(col_name) + 1e-3)


def extract_motion_features(
    tracker: DataFrame, grippers: Mapping[str, DataFrame]
) -> DataFrame:
    """Extract tracker path length, tracker speed and gripper usage as (session_id, feature, value) rows."""

    def unpivot_features(
        stats_df: DataFrame, device: Column, values: Mapping[str, Column]
    ) -> DataFrame:
        rows = (
            {"feature": concat(device, lit(f".{name}")), "value": value}
            for name, value in values.items()
        )
        return stats_df.select("session_id", explode_variants(rows))

    opening = when(col("ouverture_mm").between(0, MAX_OPENING_MM), col("ouverture_mm"))
    switch = upper(trim("sw"))
    gripper_stats = (
        union_tagged(grippers, "table_name")
        .groupBy("session_id", "table_name")
        .agg(
            avg(opening).alias("mean_opening"),
            stddev_pop(opening).alias("opening_spread"),
            avg(when(switch == "ON", 1).when(switch == "OFF", 0)).alias(
                "gripping_share"
            ),
        )
    )
    tracker_features = unpivot_features(
        compute_motion_stats(tracker),
        concat(lit("tracker_"), "tracker_num"),
        {name: _log_scale(name) for name in ("path_m", "mean_speed", "max_speed")},
    )
    gripper_features = unpivot_features(
        gripper_stats,
        col("table_name"),
        {name: _log_scale(name) for name in ("mean_opening", "opening_spread")}
        | {"gripping_share": col("gripping_share")},
    )
    return tracker_features.unionByName(gripper_features).filter(is_finite("value"))


def _compute_robust_stats(
    features: DataFrame, group_cols: list[str], output_col: str
) -> DataFrame:
    """Compute each group's median and IQR-based spread, both of which are robust to outliers."""
    quartiles = features.groupBy(*group_cols).agg(
        count("*").alias("sessions"),
        *approx_quantiles("value", {"low": 0.25, "usual": 0.5, "high": 0.75}),
    )
    spread = greatest(
        (col("high") - col("low")) / _STANDARD_NORMAL_IQR, lit(_MIN_SPREAD)
    )
    return quartiles.select(
        *group_cols,
        struct("sessions", "usual", spread.alias("spread")).alias(output_col),
    )


def rank_sessions(features: DataFrame, feed_sessions: DataFrame) -> DataFrame:
    """Return one row per session that has features, with the most anomalous first in ``review_rank``.

    ``score`` is the root mean square of the session's robust z-scores, so a typical session scores about 1.
    ``top_feature`` and ``top_deviation`` give the most anomalous feature and its signed z-score. Each feature's
    baseline is a weighted average of scenario and global statistics; ``scenario_weight`` is the scenario's mean weight.
    """
    scenarios = feed_sessions.select(
        "session_id", null_if_empty(lower(trim("scenario"))).alias("scenario")
    )
    with Workspace(features.sparkSession) as workspace:
        features = workspace.materialize(
            join_large(features, scenarios, ["session_id"], "left")
        )
        scenario_stats = _compute_robust_stats(features, ["scenario", "feature"], "own")
        weight = zeroifnull(
            col("own.sessions") / (col("own.sessions") + PRIOR_SESSIONS)
        )
        baseline = {
            name: weight * zeroifnull(f"own.{name}")
            + (1 - weight) * col(f"overall.{name}")
            for name in ("usual", "spread")
        }
        z_score = col("deviation")
        max_deviation = F.max(struct(F.abs(z_score), "feature", z_score))
        with_scenario_stats = join_lookup(
            features, scenario_stats, ["scenario", "feature"], "left"
        )
        scores = (
            join_lookup(
                with_scenario_stats,
                _compute_robust_stats(features, ["feature"], "overall"),
                ["feature"],
            )
            .withColumn(
                "deviation", (col("value") - baseline["usual"]) / baseline["spread"]
            )
            .groupBy("session_id", "scenario")
            .agg(
                count("*").alias("features"),
                sqrt(avg(z_score * z_score)).alias("score"),
                max_deviation["feature"].alias("top_feature"),
                max_deviation["deviation"].alias("top_deviation"),
                avg(weight).alias("scenario_weight"),
            )
        )
        return with_row_number(
            scores, [desc("score"), asc("session_id")], "review_rank"
        )
