"""Denormalised views of the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riglake.catalog.documents import CAMERA, SESSION_FIELDS, TRACKER
from riglake.catalog.tables import Catalog, with_slot_counts
from riglake.functions.names import highest_layer_first
from riglake.operators.rows import first_per_key


def sessions_full(catalog: Catalog) -> DataFrame:
    """Return one row per session and layer, with camera and tracker counts."""
    return catalog.counted_sessions


def deduplicate_by_highest_layer(sessions: DataFrame) -> DataFrame:
    """Keep the row from the highest (most refined) layer for each session."""
    return first_per_key(sessions, ["session_id"], highest_layer_first())


def merge_sessions_across_layers(catalog: Catalog) -> DataFrame:
    """Return one row per session from its highest layer, with distinct device slot counts across all layers."""
    sessions = (
        deduplicate_by_highest_layer(catalog.sessions)
        .select("session_id", *SESSION_FIELDS, "layer", "synced_at")
        .withColumn("video_fps", F.round("video_fps").try_cast("int"))
    )
    count_columns = {CAMERA: "camera_count", TRACKER: "tracker_count"}
    return with_slot_counts(
        sessions, catalog.slots.drop("layer").distinct(), ["session_id"], count_columns
    )
