"""Common interface for all lake layouts."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riglake.concurrency import run_concurrently
from riglake.operators.rows import union_tagged
from riglake.schemas import SAMPLE_TABLES
from riglake.session import configure
from riglake.storage import StoragePath


class Lake(ABC):
    """Base class for the three sample tables under one root folder. Changes are atomic per session and table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = StoragePath(spark, root).qualified()

    @abstractmethod
    def read(self, table: str, session_ids: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or only the given sessions using partition pruning. A missing table returns no rows."""

    @abstractmethod
    def sessions(self, table: str) -> DataFrame:
        """Return a table's distinct session IDs without reading sample values."""

    @abstractmethod
    def put_sessions(self, samples: Mapping[str, DataFrame]) -> None:
        """Write the given rows as complete sessions, leaving all other sessions unchanged."""

    def register(self, table: str, sessions_df: DataFrame) -> None:
        """Register the given stored sessions in the Spark catalog, if the layout tracks partitions there."""

    def read_all(self) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in SAMPLE_TABLES}

    def extents(self, table: str) -> DataFrame:
        """Return partial statistics (session_id, row_count, first_ns, last_ns) that together cover a table."""
        return to_row_extents(self.read(table))

    def inventory(self) -> DataFrame:
        """Return the stored row_count, first_ns and last_ns for each table_name and session_id."""
        extents_df = union_tagged(
            run_concurrently(self.spark, self.extents, SAMPLE_TABLES), "table_name"
        )
        # Spark reads an empty session_id partition value back as null.
        return merge_extents(
            extents_df.fillna({"session_id": ""}), "table_name", "session_id"
        )


def to_row_extents(samples_df: DataFrame) -> DataFrame:
    """Convert each sample to a single-row extent."""
    timestamp_ns = col("timestamp_ns")
    return samples_df.select(
        "session_id",
        lit(1).alias("row_count"),
        timestamp_ns.alias("first_ns"),
        timestamp_ns.alias("last_ns"),
    )


def merge_extents(extents_df: DataFrame, *keys: str) -> DataFrame:
    return extents_df.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_ns").alias("first_ns"),
        F.max("last_ns").alias("last_ns"),
    )
