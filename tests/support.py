"""Helpers shared by the tests."""

import contextlib
import io
import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from riglake.operators.rows import create_local_df
from riglake.schemas import INPUT_SCHEMAS

# A mean at a rounding midpoint may round up or down, depending on floating-point summation order.
ROUNDING_TOLERANCES = {
    **dict.fromkeys(("avg_ouverture_mm", "avg_angle_deg", "avg_ouverture"), 1e-2),
    **dict.fromkeys(("avg_x", "avg_y", "avg_z"), 1e-4),
    **{f"avg_t{number}_{axis}": 1e-6 for number in "123" for axis in "xyz"},
}


def sample_data_dir(scale_factor: str) -> str:
    """Return the directory containing the generated input tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def start_spark(tmp_dir: Path) -> SparkSession:
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    return _sort_rows(
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> list:
    """Evaluate a column expression on each text and return the results in input order."""
    input_df = create_local_df(
        spark, enumerate(texts), "place int, text string"
    ).repartition(2)
    result_df = input_df.select("place", expression(col("text")).alias("result"))
    return [
        row["result"]
        for row in sorted(collect_dicts(result_df), key=lambda row: row["place"])
    ]


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _make_arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    schema = INPUT_SCHEMAS[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of an input table. Omitted columns are null."""
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(
    root: Path, files: Mapping[str, str | bytes], mtime: float | None = None
) -> str:
    for relative_path, content in files.items():
        path = root / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        if mtime is not None:
            os.utime(path, (mtime, mtime))
    return str(root)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in a data directory and return the column names and rows."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    result = connection.sql(query)
    return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(
        collect_tuples(df),
        expected,
        [ROUNDING_TOLERANCES.get(name, 0) for name in columns],
    )


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerances: Sequence[float] = ()
) -> None:
    """Assert that rows match in any order, comparing doubles to nine digits or within per-column tolerances."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        column_tolerances = tolerances or [0] * len(expected_row)
        assert all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, column_tolerances, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=1e-9 + tolerance
        )
    return actual == expected


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None:
            return (2, 0)
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (0, float(f"{value:.9g}"))
        return (0, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
