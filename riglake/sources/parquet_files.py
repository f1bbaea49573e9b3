"""Statistics for many small Parquet files, computed on the executors so the listing stays in a DataFrame."""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from riglake.session import get_task_slots
from riglake.sources.folders import FileSystemCache

# Pickle task functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATS_COLUMNS = ("row_count", "least", "greatest")


def with_value_range(files: DataFrame, column: str) -> DataFrame:
    """Add ``row_count`` and a bigint column's min (``least``) and max (``greatest``) for the file at ``location``."""
    schema = ", ".join(
        [files.schema.toDDL(), *(f"{name} bigint" for name in _STATS_COLUMNS)]
    )
    return files.repartition(get_task_slots(files.sparkSession), "location").mapInArrow(
        partial(_append_file_stats, column), schema
    )


def _append_file_stats(
    column: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()
    for batch in batches:
        stats = [
            _read_file_stats(fs_cache, location, column)
            for location in batch["location"].to_pylist()
        ]
        for index, name in enumerate(_STATS_COLUMNS):
            batch = batch.append_column(
                name, pa.array([row[index] for row in stats], pa.int64())
            )
        yield batch


def _read_file_stats(
    fs_cache: FileSystemCache, location: str, column: str
) -> tuple[int, int | None, int | None]:
    filesystem, path = fs_cache.resolve(location)
    with filesystem.open_input_file(path) as source:
        parquet_file, bounds = pq.ParquetFile(source), []
        for row_group in range(parquet_file.num_row_groups):
            for values in parquet_file.read_row_group(
                row_group, [column], use_threads=False
            ).columns:
                bounds += (
                    bound
                    for bound in pc.min_max(values).as_py().values()
                    if bound is not None
                )
        return (
            parquet_file.metadata.num_rows,
            min(bounds, default=None),
            max(bounds, default=None),
        )
