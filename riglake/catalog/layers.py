"""Reports on storage layer contents and on session promotion between layers."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    avg,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from riglake.catalog.documents import SESSION_FIELDS, accepted, parse_files
from riglake.functions.names import folder_name, layer_rank
from riglake.functions.numbers import SECONDS_PER_HOUR, is_finite, fraction_where
from riglake.functions.text import format_year_month, count_occurrences
from riglake.operators.rows import (
    join_large,
    join_lookup,
    explode_matching_labels,
    explode_variants,
)
from riglake.schemas import LAYERS
from riglake.sources.layers import has_metadata_name, is_metadata_file

DRIFT_FIELDS = (*SESSION_FIELDS, "cameras_count", "trackers_count")


def count_discovered_files(listing: DataFrame) -> DataFrame:
    """Count listed files and metadata files per scan and layer, without reading file contents."""
    path = col("file_path")
    is_discovered = col("found")
    return (
        listing.withColumn("found", is_metadata_file(path))
        .groupBy("scanned_at", "layer")
        .agg(
            count("*").alias("files_listed"),
            count_if(is_discovered).alias("metadata_files"),
            count_if(has_metadata_name(path) & ~is_discovered).alias("too_deep"),
            F.max(when(is_discovered, zeroifnull("mtime"))).alias("newest_mtime"),
        )
    )


def compute_folder_totals(listing: DataFrame) -> DataFrame:
    """Roll up direct and recursive file counts and the latest modification time per scan and folder.

    Every file contributes a row to its root folder, but partial aggregation combines these before the shuffle.
    """
    path, level = col("file_path"), col("level")
    return (
        listing.withColumns(
            {
                "levels": count_occurrences(path, "/"),
                "is_metadata": has_metadata_name(path),
            }
        )
        .filter(path.contains("/"))
        .withColumn("level", explode(sequence(lit(1), "levels")))
        .withColumn("folder", call_function("substring_index", path, lit("/"), level))
        .filter(col("folder") != "")
        .groupBy("scanned_at", "folder", (level - 2).alias("depth"))
        .agg(
            count_if(level == col("levels")).alias("direct_files"),
            count("*").alias("total_files"),
            count_if("is_metadata").alias("metadata_files"),
            F.max(zeroifnull("mtime")).alias("newest_mtime"),
        )
    )


def compute_promotion_funnel(sessions: DataFrame) -> DataFrame:
    """Count the sessions that reached each layer, and those that skipped a layer, per capture month."""
    layer_flags = sessions.groupBy("session_id").agg(
        format_year_month(F.min("start_time")).alias("month"),
        *(bool_or(col("layer") == layer).alias(layer) for layer in LAYERS),
    )
    bronze = col("bronze")
    silver = col("silver")
    gold = col("gold")
    return layer_flags.groupBy("month").agg(
        count("*").alias("sessions"),
        *(count_if(layer).alias(f"in_{layer}") for layer in LAYERS),
        count_if((gold & ~silver) | (silver & ~bronze)).alias("skipped_layer"),
        fraction_where(gold).alias("gold_rate"),
    )


def _promotion_window() -> WindowSpec:
    return Window.partitionBy("session_id").orderBy(layer_rank(col("layer")))


def compute_promotion_lag(files: DataFrame) -> DataFrame:
    """Compute promotion lag in hours per layer transition, using each session's earliest file in each layer.

    Files without a modification time are excluded. ``backdated`` counts the transitions with a negative lag.
    """
    arrival_time = col("arrived")
    hours = col("hours")
    window = _promotion_window()
    return (
        accepted(parse_files(files))
        .filter(col("layer").isin(*LAYERS) & (col("mtime") > 0))
        .groupBy("session_id", "layer")
        .agg(F.min("mtime").alias("arrived"))
        .select(
            lag("layer").over(window).alias("from_layer"),
            col("layer").alias("to_layer"),
            ((arrival_time - lag(arrival_time).over(window)) / SECONDS_PER_HOUR).alias(
                "hours"
            ),
        )
        .dropna(subset="from_layer")
        .groupBy("from_layer", "to_layer")
        .agg(
            count("*").alias("sessions"),
            count_if(hours < 0).alias("backdated"),
            avg(hours).alias("mean_hours"),
            F.max(hours).alias("max_hours"),
        )
    )


def detect_promotion_drift(sessions_full: DataFrame) -> DataFrame:
    """Return the fields that differ between a session's copy in one layer and its copy in the nearest earlier layer."""
    previous = col("earlier")
    drift_conditions = {
        field: ~col(field).eqNullSafe(previous[field]) for field in DRIFT_FIELDS
    }
    return (
        sessions_full.filter(col("layer").isin(*LAYERS))
        .withColumn(
            "earlier", lag(struct("layer", *DRIFT_FIELDS)).over(_promotion_window())
        )
        .filter(previous.isNotNull())
        .select(
            "session_id",
            previous["layer"].alias("from_layer"),
            col("layer").alias("to_layer"),
            explode_matching_labels(drift_conditions).alias("field"),
        )
    )


def compute_storage_growth(files: DataFrame, feed_sessions: DataFrame) -> DataFrame:
    """Compute the session count, GB stored, and GB added and removed since the previous scan, per scan and layer.

    An invalid file uses its folder name as the session ID. A session without a finite, non-negative size in the
    feed is counted as unsized and adds nothing to the size totals.
    """
    # One row per scan, each carrying the small set of layers seen across all scans.
    scans = (
        files.groupBy("scanned_at")
        .agg(collect_set("layer").alias("layers"))
        .withColumn("next_scan", lead("scanned_at").over(Window.orderBy("scanned_at")))
        .withColumn(
            "layers",
            array_distinct(flatten(collect_set("layers").over(Window.partitionBy()))),
        )
    )
    size_gb = col("size_gb")
    scan_times = col("times")
    sizes = feed_sessions.filter(is_finite("size_gb") & (size_gb >= 0)).select(
        "session_id", "size_gb"
    )
    scan_history = (
        parse_files(files)
        .groupBy(
            "layer",
            coalesce("session_id", folder_name(col("file_path"))).alias("session_id"),
        )
        .agg(collect_set("scanned_at").alias("times"))
    )
    session_scans = join_large(scan_history, sizes, ["session_id"], "left").withColumn(
        "scanned_at", explode(scan_times)
    )
    adjacent_scans = scans.withColumn(
        "last_scan", lag("scanned_at").over(Window.orderBy("scanned_at"))
    ).drop("layers")

    def size_if_absent_at(scan_col: str) -> Column:
        return when(
            ~array_contains(scan_times, col(scan_col)).eqNullSafe(True), size_gb
        )

    row_variants = [
        {
            "scanned_at": col("scanned_at"),
            "is_held": lit(True),
            "moved_gb": size_if_absent_at("last_scan"),
        },
        {
            "scanned_at": col("next_scan"),
            "is_held": lit(False),
            "moved_gb": size_if_absent_at("next_scan"),
        },
    ]
    is_stored = col("is_held")
    totals = (
        join_lookup(session_scans, adjacent_scans, ["scanned_at"])
        .select("layer", size_gb, explode_variants(row_variants))
        .groupBy("scanned_at", "layer")
        .agg(
            count_if(is_stored).alias("sessions"),
            count_if(is_stored & size_gb.isNull()).alias("unsized_sessions"),
            F.sum(when(is_stored, size_gb)).alias("held_gb"),
            F.sum(when(is_stored, col("moved_gb"))).alias("arrived_gb"),
            F.sum(when(~is_stored, col("moved_gb"))).alias("left_gb"),
        )
    )
    scan_layer_pairs = scans.select("scanned_at", explode("layers").alias("layer"))
    return scan_layer_pairs.join(totals, ["scanned_at", "layer"], "left").fillna(0)
