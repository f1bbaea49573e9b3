"""Reports on physical cameras and trackers, identified by device kind and serial number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    zeroifnull,
)

from riglake.catalog.tables import SESSION_KEY, Catalog
from riglake.operators.components import connected_components
from riglake.operators.rows import join_large, join_lookup
from riglake.scratch import materialize


def _get_devices_with_serial(catalog: Catalog) -> DataFrame:
    return catalog.devices.filter(col("serial") != "")


def build_device_inventory(catalog: Catalog) -> DataFrame:
    """Return each device's distinct session and slot counts, and when it was first and last used."""
    return (
        join_large(
            _get_devices_with_serial(catalog),
            catalog.sessions.select(*SESSION_KEY, "start_time"),
            SESSION_KEY,
            "left",
        )
        .groupBy("device_kind", "serial")
        .agg(
            count_distinct("session_id").alias("sessions"),
            count_distinct("slot").alias("slots"),
            F.min("start_time").alias("first_used"),
            F.max("start_time").alias("last_used"),
        )
    )


def group_sessions_by_shared_devices(catalog: Catalog) -> DataFrame:
    """Group sessions that are linked, directly or transitively, by shared devices.

    To avoid a pairwise session join, each session adds edges from its devices to its anchor, the one with the lowest
    ID. Sessions on the same hardware produce the same edges, so the iterated graph scales with the number of devices.
    """
    device = concat_ws(":", "device_kind", "serial").alias("device")
    session_devices = materialize(
        _get_devices_with_serial(catalog).select("session_id", device).distinct()
    )
    anchors = session_devices.groupBy("session_id").agg(F.min("device").alias("anchor"))
    components = connected_components(
        join_lookup(session_devices, anchors, ["session_id"]), "device", "anchor"
    )

    session_roots = anchors.join(
        components, col("anchor") == col("node"), "left"
    ).select("session_id", coalesce("root", "anchor").alias("root"))
    groups = (
        session_roots.groupBy("root")
        .agg(F.min("session_id").alias("group_id"), count("*").alias("group_sessions"))
        .join(components.groupBy("root").count(), "root", "left")
        .withColumn("group_devices", zeroifnull("count") + 1)
    )
    return (
        catalog.copies.select("session_id")
        .distinct()
        .join(join_lookup(session_roots, groups, ["root"]), "session_id", "left")
        .select(
            "session_id",
            coalesce("group_id", "session_id").alias("group_id"),
            coalesce("group_sessions", lit(1)).alias("group_sessions"),
            zeroifnull("group_devices").alias("group_devices"),
        )
    )
