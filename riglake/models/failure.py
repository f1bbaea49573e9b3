"""Predict a capture's failure probability from its rig, operator, scenario, shift and duration."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    trim,
    upper,
    when,
)

from riglake.operators.rows import create_local_df
from riglake.sinks.versions import VersionLog

MODEL_NAME = "session_failure"

# Feature hashing bounds the model size regardless of cardinality, and gives unseen categories no weight.
HASH_BUCKETS = 2**15
# Prior standard deviation of the effect of one rig, operator or scenario on the log-odds.
PRIOR_SPREAD = 0.6
MAX_ITERATIONS = 30

_CATEGORICAL_FEATURES = ("station_id", "operator", "scenario", "shift")
INPUT_COLUMNS = (
    "session_id",
    "session_date",
    "failed",
    *_CATEGORICAL_FEATURES,
    "duration_s",
)


def _build_features() -> dict[str, Column]:
    """Build the features, all categorical. Duration is bucketed because risk first rises and then falls with it."""
    features = {f"{name}_class": upper(trim(name)) for name in _CATEGORICAL_FEATURES}
    duration_bucket = floor(2 * log2(greatest("duration_s", lit(1.0))))
    return features | {
        "length_class": when(isnotnull("duration_s"), duration_bucket).cast("string")
    }


def split_by_cutoff(sessions: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split sessions into those before ``cutoff`` with a known outcome, and all others."""
    is_history = (isnotnull("failed") & (col("session_date") < cutoff)).eqNullSafe(True)
    return sessions.filter(is_history), sessions.filter(~is_history)


def train(history: DataFrame) -> PipelineModel:
    """Fit a logistic regression whose regularization decreases as the training set grows.

    One failed and one successful example with null features are added as a prior, so an empty or
    single-class history still produces a usable model.
    """
    features = _build_features()
    prior_df = create_local_df(history.sparkSession, [(0.0,), (1.0,)], "label double")
    train_df = history.withColumns(features).select(
        *features, col("failed").cast("double").alias("label")
    )
    train_df = train_df.unionByName(prior_df, allowMissingColumns=True)
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=HASH_BUCKETS
        ),
        LogisticRegression(
            regParam=1 / (PRIOR_SPREAD**2 * train_df.count()),
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def score(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Return ``session_id``, the reported ``failed`` flag and the predicted failure ``probability``."""
    predictions = model.transform(sessions.withColumns(_build_features()))
    return predictions.select(
        "session_id",
        "failed",
        vector_to_array(col("probability"))[1].alias("probability"),
    )


def publish_model(spark: SparkSession, model: PipelineModel, root: str) -> None:
    """Save a model under ``root`` as the current version, retaining earlier versions."""
    log = VersionLog(spark, root, "model")
    folder = log.new_folder(MODEL_NAME)
    model.save(log.locate(folder))
    log.append(log.latest() + 1, {MODEL_NAME: folder})


def load_current_model(spark: SparkSession, root: str) -> PipelineModel:
    """Load the most recently published model."""
    log = VersionLog(spark, root, "model")
    return PipelineModel.load(log.locate(log.read(log.latest())[MODEL_NAME]))
