"""Incrementally update the catalog from a stream of scanned files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riglake.catalog.sync import merge_files
from riglake.sinks.store import Store
from riglake.streaming.runner import StreamOptions, start_foreach_batch


def follow_scans(
    layer_files: DataFrame, store: Store, options: StreamOptions
) -> StreamingQuery:
    """Commit each ``layer_files`` micro-batch to the catalog, so results are visible while a scan is running."""
    return start_foreach_batch(
        layer_files, lambda batch_df: merge_files(store, batch_df), store, options
    )
