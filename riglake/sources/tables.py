"""Readers for the input tables, stored as ``<name>.parquet`` in a single directory."""

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from riglake.operators.rows import union_all
from riglake.schemas import INPUT_SCHEMAS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream from an append-only directory of Parquet files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(table_path(data_dir, name))


def cycle_times(timestamp_dfs: Iterable[DataFrame]) -> list[datetime]:
    """Return the distinct timestamps of single-column DataFrames in ascending order, one per sync cycle to replay."""
    micros_df = (
        union_all(df.toDF("cycle_at") for df in timestamp_dfs)
        .select(unix_micros("cycle_at"))
        .distinct()
    )
    return sorted(
        _EPOCH + timedelta(microseconds=micros) for (micros,) in micros_df.collect()
    )
