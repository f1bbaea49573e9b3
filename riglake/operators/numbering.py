"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from riglake.operators.rows import create_local_df
from riglake.scratch import materialize


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given order.

    Rows are sorted across range partitions and materialized, which keeps each row's partition and position
    stable across task retries. A row's number is that position plus the row count of all earlier partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, so neither this list nor the broadcast grows with the data.
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(count("*"), F.min("_serial")).collect()
    )
    start_rows = accumulate((size for _, size, _ in partition_stats), initial=1)
    offsets_df = create_local_df(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, _, min_id), start in zip(partition_stats, start_rows)
        ],
        "_slice int, _shift bigint",
    )
    return sorted_df.join(broadcast(offsets_df), "_slice").select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def take_top_n(
    df: DataFrame, order: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows in order, numbered from 1. They move to a single partition, so keep ``n`` small."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(
        output_col, row_number().over(Window.orderBy(*order)).cast("bigint")
    )
