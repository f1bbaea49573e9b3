"""Spark session setup for corpus operators that run Python on the executors."""

import functools
import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from riglake.scratch import new_scratch_path
from riglake.storage import StoragePath

# These defaults only affect memory and disk usage, so user settings take precedence.
SPARK_TUNING_CONF = {
    # A batch of 10,000 long texts would use too much memory in a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@functools.lru_cache(maxsize=1)
def prepare(spark: SparkSession) -> SparkSession:
    """Ship the library to the executors and apply the tuning defaults, once per session."""
    for key, value in SPARK_TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    package_dir = Path(__file__).resolve().parents[1]
    # If the library runs from an archive, it was submitted with the job and is already on the executors.
    if package_dir.is_dir():
        archive = StoragePath(spark, f"{new_scratch_path(spark, package_dir.name)}.zip")
        archive.create_bytes(_zip_package(package_dir))
        spark.sparkContext.addPyFile(archive.qualified())
    return spark


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each job ends, instead of waiting for garbage collection.

    Use this for steps that materialize all their results, so no shuffle output is reused.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def sanitize_utf8(column_name: str = "text") -> Column:
    """Make a text column safe for Arrow by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column_name), lit(""))


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    return buffer.getvalue()
