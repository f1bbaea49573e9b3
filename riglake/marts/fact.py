"""The operator dimension and the session fact.

These joins use no broadcast hints. Spark broadcasts the staff table automatically when it is small enough;
otherwise adaptive query execution splits the skewed partition of an operator with a large share of the sessions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from riglake.catalog.views import deduplicate_by_highest_layer
from riglake.feeds.staging import OPERATORS
from riglake.functions.numbers import minutes_between
from riglake.operators.rows import first_per_key, join_large


def build_operator_dimension(staged_operators: DataFrame) -> DataFrame:
    """Select the key and typed fields of every staff record, dropping the source document."""
    return staged_operators.select(
        OPERATORS.key, *(field.column for field in OPERATORS.fields)
    )


def with_operators(sessions: DataFrame, operators: DataFrame) -> DataFrame:
    """Left join every staff record whose username matches the session's operator, case-insensitively."""
    staff = operators.withColumnRenamed("status", "operator_status")
    return sessions.join(staff, upper("operator") == upper("username"), "left").drop(
        "username"
    )


def with_one_operator(sessions: DataFrame, operators: DataFrame) -> DataFrame:
    """Like :func:`with_operators`, but first deduplicate staff records by username, keeping the lowest id."""
    with_login = operators.withColumn("login", upper("username"))
    return with_operators(
        sessions, first_per_key(with_login, ["login"], ["operator_id"]).drop("login")
    )


def _with_stored_copies(sessions: DataFrame, sessions_full: DataFrame) -> DataFrame:
    """Left join the stored copies, hashing the narrow session rows to avoid sorting the copies' JSON documents."""
    copies = sessions_full.select(
        "session_id",
        "start_time",
        "end_time",
        "trigger_time",
        "synced_at",
        col("duration_seconds").alias("hdd_duration_seconds"),
        "layer",
        "source_path",
        "video_width",
        "video_height",
        "video_fps",
        "metadata_json",
        "cameras_count",
        "trackers_count",
        minutes_between("end_time", "synced_at").alias("capture_to_sync_latency_min"),
    )
    return join_large(sessions, copies, ["session_id"], "left", hash_left=True)


def build_session_fact(
    sessions: DataFrame, operators: DataFrame, sessions_full: DataFrame
) -> DataFrame:
    """Build one fact row per feed session, matching staff record and stored copy: three layers give three rows."""
    return _with_stored_copies(with_operators(sessions, operators), sessions_full)


def narrow_fact(
    sessions: DataFrame, operators: DataFrame, copies: DataFrame
) -> DataFrame:
    """Return the rows of :func:`build_session_fact` with only the layer of each copy, which is all rollups need."""
    return join_large(
        with_operators(sessions, operators), copies, ["session_id"], "left"
    )


def build_best_layer_fact(
    sessions: DataFrame, operators: DataFrame, sessions_full: DataFrame
) -> DataFrame:
    """Build one fact row per session, deduplicating operators and copies before the joins to avoid fan-out."""
    return _with_stored_copies(
        with_one_operator(sessions, operators),
        deduplicate_by_highest_layer(sessions_full),
    )
