"""Parser for the recorders' CSV format.

The first line is always the header, followed by one sample per non-empty line. Fields are split on every comma and
mapped to the schema by position; quotes are treated as literal text. A malformed field becomes null without affecting
the rest of the line. Spark's CSV reader would skip blank lines before the header, drop whitespace-only lines and
parse ``NaN`` or ``5d`` as numbers, so lines are split and parsed with column expressions instead.

Line DataFrames have session_dir, file_name and ``line``; an unreadable file yields a single null line.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    split,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType

from riglake.functions.text import parse_integer, parse_number
from riglake.schemas import FILE_SCHEMAS, sample_file
from riglake.scratch import Workspace

FILE_KEY = ["session_dir", "file_name"]

# Field values that represent null.
NULL_MARKERS = ("", "\\N")


def extract_lines_from_texts(
    files: DataFrame, has_header: Column | bool = True
) -> DataFrame:
    """Explode ``file_text``, which must contain complete lines, into one row per data line."""
    exploded = posexplode_outer(split("file_text", "\r?\n")).alias("at", "line")
    lines = files.select(
        *FILE_KEY, lit(has_header).cast("int").alias("first"), exploded
    )
    is_data = (col("at") >= col("first")) & (col("line") != "")
    return lines.filter(col("line").isNull() | is_data).select(*FILE_KEY, "line")


def extract_lines_from_ranges(ranges: DataFrame) -> DataFrame:
    """Extract data lines from files read in byte ranges. One unreadable range marks the whole file as unreadable."""
    workspace = Workspace(ranges.sparkSession)
    is_failed_split = isnull("file_text") & ((col("start") > 0) | isnotnull("end"))
    ranges, failed_count = workspace.counted(
        ranges.select(*FILE_KEY, "start", "end", "file_text"), is_failed_split
    )
    if failed_count:
        # Materialize so Spark knows this side is small and can run the anti join without shuffling the file text.
        unreadable = workspace.materialize(
            ranges.filter(is_failed_split).select(*FILE_KEY).distinct()
        )
        ranges = ranges.join(unreadable, FILE_KEY, "left_anti").unionByName(
            unreadable, allowMissingColumns=True
        )
    return extract_lines_from_texts(ranges, col("start") == 0)


def split_fields(lines: DataFrame, table: str) -> DataFrame:
    """Split one sample table's data lines on commas, returning session_dir and a ``fields`` array."""
    table_lines = lines.filter(
        (col("file_name") == sample_file(table)) & col("line").isNotNull()
    )
    return table_lines.select("session_dir", split("line", ",").alias("fields"))


@cache
def typed_fields(table: str) -> tuple[Column, ...]:
    """Return expressions that parse ``fields`` into the table's typed sample columns."""
    return tuple(
        _parse_field(get("fields", index), field.dataType).alias(field.name)
        for index, field in enumerate(FILE_SCHEMAS[table])
    )


def parse_samples(lines: DataFrame, table: str) -> DataFrame:
    """Parse data lines from uploaded files into rows for one sample table."""
    return split_fields(lines, table).select(
        col("session_dir").alias("session_id"), *typed_fields(table)
    )


def _parse_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return when(~text.isin(*NULL_MARKERS), text)
    if isinstance(data_type, DoubleType):
        return parse_number(text)
    return parse_integer(text, data_type)
