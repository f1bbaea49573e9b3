"""Export selected top-level metadata keys."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    col,
    concat,
    left,
    length,
    lit,
    map_keys,
    struct,
    to_json,
)

from riglake.functions import json

EXPORT_SUFFIX = "_metadata_selected.json"


def select_keys(documents: DataFrame, keys: Collection[str]) -> DataFrame:
    """Return each session's JSON document filtered to the requested keys, along with its export file name."""
    selected_keys = lit(sorted(keys)).cast("array<string>")
    present_keys = array_intersect(
        selected_keys, map_keys(json.members(col("document")))
    )
    return documents.select(
        "session_dir",
        concat("session_dir", lit(EXPORT_SUFFIX)).alias("export_name"),
        array_join(present_keys, ",").alias("kept_keys"),
        json.filter_keys(
            col("json_text"), lambda key: array_contains(selected_keys, key)
        ).alias("selected_json"),
    )


def write_selections(selections: DataFrame, path: str) -> None:
    """Write one JSON line per session to a new folder, with the selection as a nested object."""
    header = to_json(struct("session_dir", "export_name", "kept_keys"))
    line = concat(
        left(header, length(header) - 1),
        lit(',"selected_json":'),
        "selected_json",
        lit("}"),
    )
    selections.select(line).write.text(path)


def read_selections(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by :func:`write_selections`."""
    return spark.read.json(
        path,
        "session_dir string, export_name string, kept_keys string, selected_json string",
    )
