"""Start streaming queries that process micro-batches with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riglake.lake.by_day import DailyLake
from riglake.scratch import scratch_scope
from riglake.session import configure
from riglake.sinks.store import Store
from riglake.sinks.versions import RETAINED_VERSIONS


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location, trigger interval and number of target versions to retain for a streaming query.

    Without an interval, the query uses the ``availableNow`` trigger: it processes all available data and stops.
    """

    checkpoint: str
    interval_s: int | None = None
    keep_states: int = RETAINED_VERSIONS


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    target: Store | DailyLake,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write each micro-batch to ``target`` via ``batch_handler``. Reuse the checkpoint to resume the query."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(target.spark):
            batch_handler(batch_df)
        target.expire(options.keep_states)

    configure(stream_df.sparkSession)
    trigger_options = (
        {"availableNow": True}
        if options.interval_s is None
        else {"processingTime": f"{options.interval_s} seconds"}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger_options)
        .foreachBatch(process_batch)
        .start()
    )
