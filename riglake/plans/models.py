"""Queries that fit statistical and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riglake.models import anomaly, calibration, failure, zones
from riglake.plans import examples
from riglake.plans.inputs import InputData, Inputs
from riglake.scratch import materialize, new_scratch_path


def gripper_calibration_fit(spark: SparkSession, data: InputData) -> DataFrame:
    """Fit a linear regression of lever angle on opening for each gripper."""
    return calibration.fit_calibration(Inputs(spark, data).grippers)


def session_failure_model(
    spark: SparkSession,
    data: InputData,
    cutoff: str = examples.TRAINING_CUTOFF,
    model_root: str | None = None,
) -> DataFrame:
    """Train a failure model on sessions before the cutoff date, publish it, and score the remaining sessions."""
    sessions = materialize(
        Inputs(spark, data).feed_sessions.select(*failure.INPUT_COLUMNS)
    )
    training_df, scoring_df = failure.split_by_cutoff(
        sessions, date.fromisoformat(cutoff)
    )
    model_root = model_root or new_scratch_path(spark, "models")
    failure.publish_model(spark, failure.train(training_df), model_root)
    return failure.score(failure.load_current_model(spark, model_root), scoring_df)


def workspace_zones(
    spark: SparkSession, data: InputData, zone_count: int = 8
) -> DataFrame:
    """Cluster tracker 1's positions into workspace zones."""
    return zones.fit_zones(Inputs(spark, data).tracker, zone_count)


def motion_anomaly_scores(spark: SparkSession, data: InputData) -> DataFrame:
    """Rank sessions by how anomalous their tracker and gripper motion is for their scenario."""
    inputs = Inputs(spark, data)
    return anomaly.rank_sessions(
        anomaly.extract_motion_features(inputs.tracker, inputs.grippers),
        inputs.feed_sessions,
    )
