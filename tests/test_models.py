"""Tests for the models using holdout data, brute-force checks and injected anomalies."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from riglake.models import anomaly, failure
from riglake.models.zones import fit_zones
from riglake.operators.rows import create_local_df
from riglake.plans import models
from riglake.plans.inputs import Inputs
from riglake.schemas import TRACKER_TABLE, position_columns
from tests.support import collect_dicts, sample_data_dir, make_input_df, collect_tuples

CUTOFF = date(2025, 7, 15)
SESSION_SCHEMA = (
    "session_id string, session_date date, failed boolean, station_id string, operator string, scenario string, "
    "shift string, duration_s double"
)


def roc_auc(scores, labels):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_failure_model_outperforms_scenario_baseline_on_holdout(spark):
    data_dir = sample_data_dir("sf0.1")
    train, holdout = (
        df.toPandas()
        for df in failure.split_by_cutoff(Inputs(spark, data_dir).feed_sessions, CUTOFF)
    )
    scored = models.session_failure_model(spark, data_dir).toPandas()
    assert sorted(scored.session_id) == sorted(holdout.session_id)
    assert scored.probability.between(0, 1).all()

    labelled = scored.dropna().merge(holdout[["session_id", "scenario"]])
    holdout_labels = labelled.failed.astype(bool)
    train_labels = train.failed.astype(float)
    baseline = labelled.scenario.map(
        train_labels.groupby(train.scenario).mean()
    ).fillna(train_labels.mean())
    assert (
        roc_auc(labelled.probability, holdout_labels)
        > roc_auc(baseline, holdout_labels) + 0.05
    )


@pytest.mark.parametrize(
    "outcomes", [[], [False] * 3], ids=["no history", "one outcome"]
)
def test_saved_model_handles_unseen_categories_and_null_features(
    spark, tmp_path, outcomes
):
    rows = [
        (f"old{i}", date(2025, 1, 1), failed, "r", "o", "s", "shift_1", 5.0)
        for i, failed in enumerate(outcomes)
    ]
    rows += [("blank", *[None] * 7), ("unseen", CUTOFF, True, "x", "x", "x", "x", -1.0)]
    train_df, holdout_df = failure.split_by_cutoff(
        create_local_df(spark, rows, SESSION_SCHEMA), CUTOFF
    )
    failure.publish_model(spark, failure.train(train_df), str(tmp_path))
    scores = collect_tuples(
        failure.score(failure.load_current_model(spark, str(tmp_path)), holdout_df)
    )
    assert [row[:2] for row in scores] == [("blank", None), ("unseen", True)]
    assert all(0 < probability < 1 for *_, probability in scores)


def assert_zones_converged(tracker_df, expected_zones):
    points = np.array(collect_tuples(tracker_df, *position_columns(1)), dtype=float)
    points = points[(np.abs(points) <= 1000).all(axis=1)]
    zones = collect_tuples(fit_zones(tracker_df))
    centroids = [zone[1:4] for zone in zones]
    assert [zone[0] for zone in zones] == list(
        range(1, expected_zones + 1)
    ) and centroids == sorted(centroids)

    squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    next_iteration_sse = 0
    for zone_id, *_, count, sse in zones:
        in_zone = squared_distances.argmin(axis=1) == zone_id - 1
        assert count == in_zone.sum() > 0 and sse == pytest.approx(
            squared_distances[in_zone, zone_id - 1].sum()
        )
        next_iteration_sse += (
            (points[in_zone] - points[in_zone].mean(axis=0)) ** 2
        ).sum()
    assert next_iteration_sse >= 0.99 * squared_distances.min(axis=1).sum()


def test_zones_converge_on_sample_data(spark):
    assert_zones_converged(Inputs(spark, sample_data_dir("sf0.1")).tracker, 8)


@pytest.mark.parametrize(
    ("rare_points", "expected_zones"), [(0, 1), (2, 3), (7, 8), (11, 8)]
)
def test_zones_converge_on_mostly_duplicate_points(spark, rare_points, expected_zones):
    points = [(0.1, 0.2, 0.3)] * 60_000 + [
        (float(i), 1.0, 0.0) for i in range(rare_points)
    ]
    points += [(None, 0.0, 0.0), (float("nan"), 0.0, 0.0), (1001.0, 0.0, 0.0)]
    tracker_df = create_local_df(spark, points, "x double, y double, z double").toDF(
        *position_columns(1)
    )
    assert_zones_converged(tracker_df.checkpoint(), expected_zones)


def test_anomaly_score_is_relative_to_session_scenario(spark):
    rng = random.Random(2)
    speeds = {
        f"slow_{i}": ("threading", 0.01 * rng.uniform(0.8, 1.2)) for i in range(30)
    }
    speeds |= {f"fast_{i}": ("wiping", rng.uniform(0.8, 1.2)) for i in range(30)}
    speeds |= {
        "hasty": ("THREADING ", 1.0),
        "sluggish": ("wiping", 0.1),
        "unlabelled": (None, 1.0),
    }
    tracker_rows = [
        {
            "session_id": sid,
            "timestamp_ns": step * 10**9,
            **dict.fromkeys(position_columns(1), step * speed),
        }
        for sid, (_, speed) in speeds.items()
        for step in range(5)
    ]
    gripper_df = make_input_df(
        spark,
        "pince1_data",
        [{"session_id": "gripper_only", "ouverture_mm": 5.0, "sw": "on"}],
    )
    features_df = anomaly.extract_motion_features(
        make_input_df(spark, TRACKER_TABLE, tracker_rows), {"pince1_data": gripper_df}
    )
    scenario_rows = [(sid, scenario) for sid, (scenario, _) in speeds.items()]
    scenarios_df = create_local_df(
        spark, scenario_rows, "session_id string, scenario string"
    )
    ranked = collect_dicts(
        anomaly.rank_sessions(features_df, scenarios_df).orderBy(col("review_rank"))
    )

    assert [row["review_rank"] for row in ranked] == list(range(1, len(speeds) + 2))
    assert [row["session_id"] for row in ranked[:2]] == ["hasty", "sluggish"]
    assert ranked[0]["top_deviation"] > 0 > ranked[1]["top_deviation"]
    assert ranked[1]["score"] > 5 > 3 > ranked[2]["score"]
    weights = {row["session_id"]: row["scenario_weight"] for row in ranked}
    assert (weights["hasty"], weights["unlabelled"]) == (
        pytest.approx(31 / (31 + anomaly.PRIOR_SESSIONS)),
        0,
    )
