"""Intermediate tables in the cluster's shared checkpoint folder.

Results that are reused, or that must stay stable across task retries after executor loss, are materialized as
Parquet. Downstream steps then benefit from column pruning and accurate size statistics for join planning.

A job that returns a lazy DataFrame cannot delete the tables it depends on. They are cleaned up when the
enclosing :func:`scratch_scope` exits or, outside a scope, with the application's scratch folder at shutdown.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from riglake.storage import UniqueFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCOPE: ContextVar[UniqueFolder | None] = ContextVar("scratch_scope", default=None)


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a local temporary folder, created on first use and deleted at process exit."""
    return tempfile.TemporaryDirectory(prefix="riglake-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary folder in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_temp_folder().name


@functools.cache
def _get_application_folder(spark: SparkSession, root: str) -> UniqueFolder:
    folder = UniqueFolder(spark, root, "riglake")
    folder.make_folder()
    folder.remove_at_exit()
    return folder


def _new_folder(spark: SparkSession, label: str) -> UniqueFolder:
    parent = _SCOPE.get() or _get_application_folder(spark, get_scratch_root(spark))
    return UniqueFolder(spark, parent.uri, label)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint folder. It is cleaned up when the application exits."""
    return UniqueFolder(
        spark, _get_application_folder(spark, get_scratch_root(spark)).uri, label
    ).uri


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all intermediate tables written in this context on exit, e.g. after each cycle of a long-running job."""
    folder = UniqueFolder(spark, get_scratch_root(spark), "scope")
    token = _SCOPE.set(folder)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files outlive the call because the result is lazy."""
    return Workspace(df.sparkSession).materialize(df)


class Workspace:
    """Scratch storage for one job's intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._folder = _new_folder(spark, "work")

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back."""
        path = f"{self._folder.uri}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def counted(
        self, df: DataFrame, condition: Column | bool = True
    ) -> tuple[DataFrame, int]:
        """Materialize ``df`` and also return the number of rows matching ``condition``, observed during the write."""
        metrics = Observation()
        return (
            self.materialize(
                df.observe(metrics, count_if(lit(condition)).alias("rows"))
            ),
            metrics.get["rows"],
        )

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()
