"""Reader for full extracts of the document collections, exported as JSON Lines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    date_format,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    timestamp_millis,
    transform,
    try_element_at,
    when,
)

from riglake.functions import json
from riglake.functions.convert import to_label
from riglake.functions.text import strip
from riglake.operators.documents import value_at, with_document

# Extended JSON wrappers for numbers and timestamps, e.g. {"$numberInt": "9"} and {"$date": "2025-03-01T08:00:00Z"}.
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|NaN|-?Infinity"
_WRAPPED_NUMBER_PATTERN = (
    rf'\{{\s*"\$number(?:Int|Long|Double|Decimal)"\s*:\s*"({_NUMBER_PATTERN})"\s*\}}'
)
_WRAPPED_TIME = r'\{\s*"\$date"\s*:\s*("[^"\\]*")\s*\}'
_WRAPPED_MILLIS = r'\{\s*"\$date"\s*:\s*(-?[0-9]{1,15})\s*\}'


def _unwrap_extended_json(doc: Column) -> Column:
    def millis_to_iso(segment: Column) -> Column:
        timestamp = timestamp_millis(
            regexp_extract(segment, _WRAPPED_MILLIS, 1).try_cast("bigint")
        )
        iso_string = date_format(timestamp, """'"'yyyy-MM-dd'T'HH:mm:ss.SSSX'"'""")
        return coalesce(
            regexp_replace(segment, lit(_WRAPPED_MILLIS), iso_string), segment
        )

    unwrapped = regexp_replace(
        regexp_replace(doc, _WRAPPED_NUMBER_PATTERN, "$1"), _WRAPPED_TIME, "$1"
    )
    normalized = array_join(
        transform(split(unwrapped, f"(?={_WRAPPED_MILLIS})"), millis_to_iso), ""
    )
    return when(doc.contains('"$'), normalized).otherwise(doc)


def read_export(spark: SparkSession, path: str, extracted_at: datetime) -> DataFrame:
    """Read an extract as doc_id, extracted_at and doc, unwrapping numbers and converting timestamps to ISO strings.

    The ID is the document's ``_id``, either plain or wrapped as ``{"$oid": ...}``. A line without one, such as a
    truncated line, uses its hash as the ID so that it can be quarantined.
    """
    doc = col("value")
    lines = spark.read.text(path).filter(strip(doc) != "")
    plain_id = value_at("_id")
    object_id = try_element_at(json.members(plain_id), lit("$oid"))
    return with_document(lines, "value", ("_id",)).select(
        coalesce(to_label(plain_id), to_label(object_id), sha2(doc, 256)).alias(
            "doc_id"
        ),
        lit(extracted_at).alias("extracted_at"),
        _unwrap_extended_json(doc).alias("doc"),
    )
