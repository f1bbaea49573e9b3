"""Append large numbers of small partitions to a Parquet table, writing and committing files on the executors.

Spark's partitioned writer initializes a Hadoop writer per file, which costs far more than writing a short session's
rows, and then moves each folder into place sequentially on the driver.
"""

import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from riglake.scratch import Workspace
from riglake.session import get_task_slots
from riglake.sources.folders import FileSystemCache, resolve_location
from riglake.storage import UniqueFolder

# Pickle task functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hive's placeholder for an empty partition value, and the characters it percent-encodes in partition names.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPES = {code: f"%{code:02X}" for code in (*range(1, 32), *b"\"#%'*/:=?\\\x7f{[]^")}

_BATCHES_PER_FILE = 32
_BUFFER_BYTES = 64 * 1024


def partition_name(key: str, value: str) -> str:
    return f"{key}={value.translate(_ESCAPES) or HIVE_DEFAULT_PARTITION}"


def add_partitions(df: DataFrame, key: str, table_path: str) -> None:
    """Write one partition per value of the string column ``key``. The partitions must not already exist.

    Each task attempt writes to its own hidden staging folder, and only attempts that Spark accepts are committed.
    A partition is committed with a single rename, so an interrupted job cannot leave it incomplete. Rebalancing
    produces one file for a typical partition and splits skewed partitions across tasks.
    """
    spark = df.sparkSession
    staging = UniqueFolder(spark, table_path, ".staging")
    keyed_df = df.withColumn(key, coalesce(make_valid_utf8(key), lit("")))
    sorted_df = keyed_df.hint("rebalance", key).sortWithinPartitions(key)
    write = partial(_write_files, key, resolve_location(staging.uri))
    publish = partial(_publish_folders, resolve_location(table_path), staging.name)
    try:
        with Workspace(spark) as workspace:
            files = workspace.materialize(
                sorted_df.mapInArrow(
                    write, "folder string, attempt string, file string"
                )
            )
            by_folder = files.repartition(get_task_slots(spark), "folder").groupBy(
                "folder"
            )
            folders = by_folder.agg(
                sort_array(collect_list(struct("attempt", "file"))).alias("files")
            )
            folders.mapInArrow(publish, "folders long").write.format("noop").mode(
                "append"
            ).save()
    finally:
        staging.remove()


def _split_batches_by_key(
    key: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(value, slice)`` for each run of equal keys in each batch, with the key column dropped."""
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        data = batch.drop_columns([key])
        for value, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield value, data.slice(start, end - start)


def _write_files(
    key: str, staging: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = FileSystemCache().resolve(staging)
    attempt_id = uuid.uuid4().hex

    def write_partitions() -> Iterator[dict[str, str]]:
        for value, runs in groupby(
            _split_batches_by_key(key, batches), key=lambda run: run[0]
        ):
            folder = partition_name(key, value)
            path = f"{base_path}/{attempt_id}/{folder}"
            filesystem.create_dir(path)
            for file_index, chunk in enumerate(
                batched((data for _, data in runs), _BATCHES_PER_FILE)
            ):
                file = f"part-{attempt_id}-{file_index}.parquet"
                with filesystem.open_output_stream(
                    f"{path}/{file}", compression=None, buffer_size=_BUFFER_BYTES
                ) as out:
                    # Dictionary encoding costs more than it saves in small files.
                    pq.write_table(
                        pa.Table.from_batches(chunk),
                        out,
                        use_dictionary=len(chunk) > 2,
                        store_schema=False,
                    )
                yield {"folder": folder, "attempt": attempt_id, "file": file}

    for files in batched(write_partitions(), 10_000):
        yield pa.RecordBatch.from_pylist(list(files))


def _publish_folders(
    table: str, staging_name: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move each partition's files into its first file's folder, then rename that into the table. Idempotent."""
    filesystem, base_path = FileSystemCache().resolve(table)
    for batch in batches:
        for row in batch.to_pylist():
            target = f"{base_path}/{row['folder']}"
            (commit_folder, first_file), *other_files = (
                (
                    f"{base_path}/{staging_name}/{file['attempt']}/{row['folder']}",
                    file["file"],
                )
                for file in row["files"]
            )
            if _exists(filesystem, target):
                if _exists(filesystem, f"{target}/{first_file}"):
                    continue
                raise FileExistsError(f"another job has written {target}")
            for folder, file in other_files:
                if folder != commit_folder:
                    _move(filesystem, f"{folder}/{file}", f"{commit_folder}/{file}")
            _move(filesystem, commit_folder, target)
        yield pa.RecordBatch.from_pydict({"folders": [batch.num_rows]})


def _exists(filesystem: fs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def _move(filesystem: fs.FileSystem, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, unless another task attempt already has."""
    try:
        filesystem.move(source, target)
    except OSError:
        if _exists(filesystem, source) or not _exists(filesystem, target):
            raise
