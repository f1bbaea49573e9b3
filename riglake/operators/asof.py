"""As-of join: match each instant to the latest reading from other streams within a tolerance."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    last,
    lit,
    sequence,
    struct,
    try_add,
    when,
)

from riglake.operators.rows import union_all
from riglake.operators.sequences import CHUNK_COLUMN, SequenceSpec, cumulative_window


def asof_join(
    instants: DataFrame,
    streams: Mapping[str, DataFrame],
    spec: SequenceSpec,
    tolerance: int,
) -> DataFrame:
    """Add one struct column per stream, holding its latest row at or up to ``tolerance`` before the instant.

    All inputs are unioned into one timeline and forward-filled within each chunk, which avoids a pairwise
    join and spreads a long sequence across many tasks. Readings near the end of a chunk are replicated
    to the next chunk. Each stream must have at most one row per key and position.
    """
    if not 0 <= tolerance <= spec.width:
        raise ValueError("the tolerance must lie between 0 and the width of a chunk")
    position = col(spec.position)
    first_chunk = spec.chunk_of(position)
    last_chunk = coalesce(spec.chunk_of(try_add(position, lit(tolerance))), first_chunk)

    def replicate_to_chunks(name: str, stream_df: DataFrame) -> DataFrame:
        reading = struct(
            *(column for column in stream_df.columns if column not in spec.keys)
        )
        target_chunks = explode(sequence(first_chunk, last_chunk))
        return stream_df.select(
            *spec.keys, position, reading.alias(name), target_chunks.alias(CHUNK_COLUMN)
        )

    timeline = union_all(
        [
            spec.with_chunk(instants).withColumn("_is_instant", lit(True)),
            *(
                replicate_to_chunks(name, stream_df)
                for name, stream_df in streams.items()
            ),
        ],
        pad=True,
    )
    readings_first_window = spec.within_chunk.orderBy(
        position, asc_nulls_first("_is_instant")
    )
    filled_df = timeline.withColumns(
        {
            name: last(name, ignorenulls=True).over(
                cumulative_window(readings_first_window)
            )
            for name in streams
        }
    )
    matched_readings = (
        when(position - col(name)[spec.position] <= tolerance, col(name)).alias(name)
        for name in streams
    )
    return filled_df.filter("_is_instant").select(*instants.columns, *matched_readings)
