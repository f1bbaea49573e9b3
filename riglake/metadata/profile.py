"""Profile the keys, values and leaf nodes of the schemaless metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    length,
    lit,
    substring,
    when,
)

from riglake.functions import json
from riglake.operators.documents import explode_leaves, explode_members
from riglake.operators.numbering import with_row_number

# Value preview formats used by the session browser.
PREVIEW_LENGTH = 80
NULL_PREVIEW = "—"
ARRAY_PREVIEW = "Array(%d)"
OBJECT_PREVIEW = "Objet (%d champs)"

ISO_TIMESTAMP_PREFIX = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def build_key_inventory(documents: DataFrame) -> DataFrame:
    """List the distinct top-level keys in sorted order, with the number of sessions containing each."""
    key_counts = (
        explode_members(documents)
        .groupBy(col("key").alias("meta_key"))
        .agg(count("*").alias("sessions"))
    )
    return with_row_number(key_counts, ["meta_key"], "key_position")


def profile_values(documents: DataFrame) -> DataFrame:
    """Return the JSON type, size and a short preview of every top-level value in each session."""
    value = col("value")
    json_type = col("kind")
    size = col("value_size")
    text = json.cast(value, "string")
    size_expr = (
        when(json_type == "string", length(text))
        .when(json_type == "array", F.size(json.elements(value)))
        .when(json_type == "object", F.size(json.members(value)))
    )
    truncated_text = concat(
        substring(text, 1, PREVIEW_LENGTH),
        when(size > PREVIEW_LENGTH, "...").otherwise(""),
    )
    preview = (
        when(json_type == "null", NULL_PREVIEW)
        .when(json_type == "array", format_string(ARRAY_PREVIEW, size))
        .when(json_type == "object", format_string(OBJECT_PREVIEW, size))
        .when(json_type != "number", truncated_text)
    )
    return (
        explode_members(documents, "session_dir")
        .withColumn("kind", json.kind(value))
        .withColumn("value_size", size_expr)
        .select(
            "session_dir",
            col("key").alias("meta_key"),
            json_type,
            size,
            preview.alias("preview"),
            when(json_type == "number", json.cast(value, "double")).alias(
                "number_value"
            ),
        )
    )


def profile_leaves(documents: DataFrame) -> DataFrame:
    """Return the path, JSON type and value of every leaf, flagging strings that start with an ISO timestamp."""
    value, json_type = col("value"), col("kind")
    return (
        explode_leaves(documents, "json_text", "session_dir")
        .withColumn("kind", json.kind(value))
        .select(
            "session_dir",
            col("path").alias("leaf_path"),
            "depth",
            json_type,
            when(json_type.isin("string", "boolean"), json.cast(value, "string")).alias(
                "text_value"
            ),
            when(json_type == "number", json.cast(value, "double")).alias(
                "number_value"
            ),
        )
        .withColumn(
            "is_iso_date",
            coalesce(col("text_value").rlike(ISO_TIMESTAMP_PREFIX), lit(False)),
        )
    )
