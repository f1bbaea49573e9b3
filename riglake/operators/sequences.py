"""Operators over ordered sequences, such as the samples of one recording.

Partitioning a window by sequence would send a very long recording (e.g. a recorder left running) to a single
task. To avoid this skew, sequences are split into chunks of ``width`` positions. Windows run within each chunk,
and chunk boundaries are handled using one summary row per chunk. Results do not depend on the width. Keys must
be non-null, and positions must be integers that are unique within their sequence.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from riglake.operators.rows import explode_variants
from riglake.scratch import materialize

CHUNK_COLUMN = "_chunk"

# An aggregate function that can also merge its own partial results: F.sum, F.min or F.max.
Reducer = Callable[[Column | str], Column]
# The columns of a single point, keyed by name.
Point = Mapping[str, Column]


@dataclass(frozen=True)
class SequenceSpec:
    """The key columns, ordering column and chunk width (in positions) of a sequence."""

    keys: tuple[str, ...]
    position: str
    width: int

    def chunk_of(self, position: Column) -> Column:
        """Return the chunk index: the position floor-divided by the width."""
        return call_function("div", position, lit(self.width)) - (
            position % self.width < 0
        ).cast("int")

    def with_chunk(self, df: DataFrame) -> DataFrame:
        return df.withColumn(CHUNK_COLUMN, self.chunk_of(col(self.position)))

    @property
    def chunk_keys(self) -> list[str]:
        return [*self.keys, CHUNK_COLUMN]

    @property
    def within_chunk(self) -> WindowSpec:
        return Window.partitionBy(*self.chunk_keys).orderBy(self.position)

    @property
    def across_chunks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(CHUNK_COLUMN)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class StepMeasure:
    """An expression evaluated on each step (a pair of consecutive points), and the function that aggregates it."""

    reduce: Reducer
    of_step: Callable[[Point, Point], Column]


def summarise_steps(
    points_df: DataFrame, spec: SequenceSpec, measures: Mapping[str, StepMeasure]
) -> DataFrame:
    """Return one row per sequence with ``points``, ``first_position``, ``last_position`` and each step measure.

    A step expression receives all non-key columns of the previous and current points. It must return null
    when the previous point is all null, so measures are null for a single-point sequence.
    """
    value_cols = [name for name in points_df.columns if name not in spec.keys]
    position_col = spec.position

    def build_step_exprs(previous: Point, current: Point) -> dict[str, Column]:
        return {
            name: measure.of_step(previous, current)
            for name, measure in measures.items()
        }

    inner_steps = build_step_exprs(
        {name: lag(name).over(spec.within_chunk) for name in value_cols},
        {name: col(name) for name in value_cols},
    )
    chunks_df = (
        spec.with_chunk(points_df)
        .withColumns(inner_steps)
        .groupBy(*spec.chunk_keys)
        .agg(
            count("*").alias("points"),
            *(
                min_by(name, position_col).alias(f"_first_{name}")
                for name in value_cols
            ),
            *(max_by(name, position_col).alias(f"_last_{name}") for name in value_cols),
            *(measure.reduce(name).alias(name) for name, measure in measures.items()),
        )
    )
    boundary_steps = build_step_exprs(
        {name: lag(f"_last_{name}").over(spec.across_chunks) for name in value_cols},
        {name: col(f"_first_{name}") for name in value_cols},
    )
    inner = {"points": col("points"), **{name: col(name) for name in measures}}
    boundary = {"points": lit(0), **{name: col(f"_seam_{name}") for name in measures}}
    return (
        chunks_df.withColumns(
            {f"_seam_{name}": step for name, step in boundary_steps.items()}
        )
        .select(
            *spec.keys,
            f"_first_{position_col}",
            f"_last_{position_col}",
            explode_variants([inner, boundary]),
        )
        .groupBy(*spec.keys)
        .agg(
            F.sum("points").alias("points"),
            F.min(f"_first_{position_col}").alias("first_position"),
            F.max(f"_last_{position_col}").alias("last_position"),
            *(measure.reduce(name).alias(name) for name, measure in measures.items()),
        )
    )


def find_runs(
    points_df: DataFrame,
    spec: SequenceSpec,
    flag_col: str,
    measures: Mapping[str, Reducer] | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive points where ``flag_col`` is true (gaps and islands).

    The flag must be non-null. The output has ``run_no`` (1-based within each sequence), ``first_position``,
    ``last_position``, ``next_position`` (the first point after the run, null at the end of the sequence),
    ``points``, and each column in ``measures`` aggregated over the run.
    """
    measures = measures or {}
    partial_runs_df = materialize(
        _find_partial_runs(points_df, spec, col(flag_col), measures)
    )
    return (
        partial_runs_df.join(
            _compute_run_offsets(partial_runs_df, spec), spec.chunk_keys
        )
        .withColumn("run_no", col("_piece") + col("_shift"))
        .filter(col("run_no") > 0)
        .groupBy(*spec.keys, "run_no")
        .agg(
            F.min("first_position").alias("first_position"),
            F.max("last_position").alias("last_position"),
            F.min("next_position").alias("next_position"),
            F.sum("points").alias("points"),
            *(reducer(name).alias(name) for name, reducer in measures.items()),
        )
    )


def _find_partial_runs(
    points_df: DataFrame,
    spec: SequenceSpec,
    is_flagged: Column,
    measures: Mapping[str, Reducer],
) -> DataFrame:
    """Find the runs within each chunk. ``_piece`` n covers the n-th run and the unflagged points after it."""
    position = col(spec.position)
    is_run_start = is_flagged & ~lag(is_flagged, 1, False).over(spec.within_chunk)
    return (
        spec.with_chunk(points_df)
        .withColumn("_opens", is_run_start)
        .withColumn(
            "_piece", count_if("_opens").over(cumulative_window(spec.within_chunk))
        )
        .groupBy(*spec.chunk_keys, "_piece")
        .agg(
            F.min(when(is_flagged, position)).alias("first_position"),
            F.max(when(is_flagged, position)).alias("last_position"),
            F.min(when(~is_flagged, position)).alias("next_position"),
            count_if(is_flagged).alias("points"),
            *(
                reducer(when(is_flagged, col(name))).alias(name)
                for name, reducer in measures.items()
            ),
        )
    )


def _compute_run_offsets(partial_runs_df: DataFrame, spec: SequenceSpec) -> DataFrame:
    """Compute the per-chunk offset that converts chunk-local run numbers to sequence-wide run numbers."""
    chunks_df = partial_runs_df.groupBy(*spec.chunk_keys).agg(
        F.max("_piece").alias("_runs"),
        (F.min("_piece") == 1).alias("_starts_flagged"),
        max_by(col("next_position").isNull(), "_piece").alias("_ends_flagged"),
    )
    continues_run = col("_starts_flagged") & lag("_ends_flagged", 1, False).over(
        spec.across_chunks
    )
    cumulative_runs = F.sum(col("_runs") - col("_carried")).over(
        cumulative_window(spec.across_chunks)
    )
    return chunks_df.withColumn("_carried", continues_run.cast("int")).select(
        *spec.chunk_keys, (cumulative_runs - col("_runs")).alias("_shift")
    )


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    *,
    max_gap: int,
    width: int,
) -> DataFrame:
    """Transitively merge each key's intervals that overlap or are at most ``max_gap`` apart.

    Returns one row per merged interval with its ``start`` and ``end``, the number of input ``intervals``,
    the length ``covered`` by at least one of them, and their ``summed`` lengths.
    """
    spec = SequenceSpec(tuple(keys), start, width)
    by_start_df = intervals_df.groupBy(*keys, start).agg(
        F.max(end).alias(end),
        count("*").alias("intervals"),
        F.sum(col(end) - col(start)).alias("summed"),
    )
    running_max_df = _with_preceding_aggregate(
        spec.with_chunk(by_start_df), spec, F.max, end, "_reach"
    )

    prev_max_end = greatest("_reach_in_chunk", "_reach_before_chunk")
    flagged_df = running_max_df.select(
        *spec.chunk_keys,
        start,
        end,
        "intervals",
        "summed",
        (prev_max_end.isNull() | (col(start) - prev_max_end > max_gap))
        .cast("bigint")
        .alias("_opens"),
        greatest(col(end) - greatest(start, prev_max_end), lit(0)).alias("covered"),
    )
    running_count_df = _with_preceding_aggregate(
        flagged_df, spec, F.sum, "_opens", "_blocks"
    )
    block_id = (
        zeroifnull("_blocks_before_chunk")
        + zeroifnull("_blocks_in_chunk")
        + col("_opens")
    )
    return (
        running_count_df.groupBy(*keys, block_id.alias("_block"))
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(F.sum(name).alias(name) for name in ("intervals", "covered", "summed")),
        )
        .drop("_block")
    )


def _with_preceding_aggregate(
    df: DataFrame, spec: SequenceSpec, reducer: Reducer, value_col: str, prefix: str
) -> DataFrame:
    """Aggregate ``value_col`` over all preceding points, adding ``<prefix>_before_chunk`` and ``<prefix>_in_chunk``."""
    df = materialize(df)
    preceding_chunks_df = (
        df.groupBy(*spec.chunk_keys)
        .agg(reducer(value_col).alias(value_col))
        .select(
            *spec.chunk_keys,
            reducer(value_col)
            .over(preceding_window(spec.across_chunks))
            .alias(f"{prefix}_before_chunk"),
        )
    )
    in_chunk_agg = reducer(value_col).over(preceding_window(spec.within_chunk))
    return df.join(preceding_chunks_df, spec.chunk_keys).withColumn(
        f"{prefix}_in_chunk", in_chunk_agg
    )
