"""Tests for writing and publishing many small partitions from executor tasks."""

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count, count_distinct, lit

from riglake.lake.by_session import SessionLake
from riglake.schemas import TRACKER_TABLE
from riglake.sinks.partitions import _publish_folders, add_partitions
from tests.support import make_input_df, collect_tuples, write_files


def list_files_recursive(root):
    return sorted(
        str(path.relative_to(root)) for path in root.rglob("*") if path.is_file()
    )


def test_writes_one_file_per_session_and_preserves_values(spark, tmp_path):
    rows = [
        ("a", "é", float("inf"), 2**62),
        ("a", "é", float("inf"), 2**62),
        ("b",),
        ("c.gz", "", -1.5, -1),
    ]
    samples_df = make_input_df(spark, TRACKER_TABLE, rows)
    lake = SessionLake(spark, str(tmp_path), "never_declared")
    lake.put_sessions({TRACKER_TABLE: samples_df})
    assert collect_tuples(lake.read(TRACKER_TABLE)) == collect_tuples(samples_df)
    assert (
        len(list_files_recursive(tmp_path))
        == len(list((tmp_path / TRACKER_TABLE).iterdir()))
        == 3
    )


def test_large_partition_is_split_across_files_without_data_loss(spark, tmp_path):
    add_partitions(
        spark.range(400_000).withColumn("key", lit("long")), "key", str(tmp_path)
    )
    output_df = spark.read.parquet(str(tmp_path))
    assert collect_tuples(
        output_df.groupBy("key").agg(count("*"), count_distinct("id"))
    ) == [("long", 400_000, 400_000)]
    assert len(list_files_recursive(tmp_path)) > 1


def test_rejects_write_to_partition_created_by_another_job(spark, tmp_path):
    write_files(tmp_path, {"key=a/theirs": ""})
    with pytest.raises(PySparkException, match="another job"):
        add_partitions(spark.range(1).withColumn("key", lit("a")), "key", str(tmp_path))
    assert list_files_recursive(tmp_path) == ["key=a/theirs"]


def test_publish_resumes_after_interruption_and_ignores_failed_task_attempts(tmp_path):
    staged_paths = ["one/key=a/1", "one/key=a/2", "three/key=a/3", "lost/key=a/4"]
    write_files(tmp_path / ".staging", dict.fromkeys(staged_paths, ""))
    files = [
        {"attempt": attempt, "file": file}
        for attempt, file in (("one", "1"), ("two", "2"), ("three", "3"))
    ]
    batch = pa.RecordBatch.from_pylist([{"folder": "key=a", "files": files}])
    for _ in range(2):
        list(_publish_folders(str(tmp_path), ".staging", [batch]))
        assert list_files_recursive(tmp_path / "key=a") == ["1", "2", "3"]
