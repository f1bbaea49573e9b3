"""Approximate nearest neighbour search using shifted space-filling curves (Liao, Lopez and Leutenegger, 2001).

Each vector is assigned a position on several Hilbert curves by a range-partitioned sort of the curve keys. A query
is scored against the blocks that overlap a window around its position. Candidates from all curves are then merged
and reranked by exact inner product.

The window size is calibrated by running a brute-force search on a sample of queries and choosing the smallest
window that reaches the target recall. It is small for clustered vectors, and large for vectors spread uniformly
across all dimensions, where no index can prune much.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    ceil,
    col,
    collect_list,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    inline,
    lit,
    percentile,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from riglake.llm.arrays import (
    flatten_lists,
    build_list_array,
    concat_ranges,
    find_run_boundaries,
)
from riglake.llm.hilbert import Curve
from riglake.llm.runtime import prepare
from riglake.operators.numbering import with_row_number
from riglake.operators.rows import join_lookup, create_local_df
from riglake.scratch import Workspace, materialize

_MATCH_SCHEMA = "probe_id bigint, vec_id bigint, score double"
_BLOCK_ROWS = 4096
_PROBE_BATCH_SIZE = 256

_ArrowData = pa.Table | pa.RecordBatch


def find_nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    *,
    count: int = 20,
    curves: int = 8,
    recall: float = 0.95,
    sample_rows: int = 256,
) -> DataFrame:
    """For each row matching ``is_query``, return the approximate top ``count`` other rows by inner product.

    ``vectors`` must have ``vec_id`` and ``embedding``. The result has ``query_id``, one-based ``rank``, ``vec_id`` and
    ``score``, computed in double precision; ties go to the smaller id. The curves and window are fitted to reach
    ``recall`` on a hash-based sample of at most ``sample_rows`` queries. The search itself covers all rows.

    Rows are excluded if the id is null, or the vector is null, zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector with the smallest hash.
    """
    with Workspace(prepare(vectors.sparkSession)) as workspace:
        valid_vectors = _filter_valid_vectors(vectors, is_query)
        queries = workspace.materialize(
            valid_vectors.filter("is_query").select(
                col("vec_id").alias("query_id"), "digest"
            )
        )
        # Fetch one extra neighbour because the matches include the query itself.
        points = workspace.materialize(
            _select_index_points(valid_vectors, queries, count + 1)
        )
        sample = (
            points.filter("is_probe")
            .orderBy("digest")
            .limit(sample_rows)
            .select("vec_id", "embedding")
            .toArrow()
        )
        if len(sample):
            fitted_curves = [
                Curve.fit(_to_matrix(sample["embedding"]), seed)
                for seed in range(curves)
            ]
            positions = _compute_curve_positions(workspace, points, fitted_curves)
            window_size = max(
                _estimate_window_size(
                    positions, _brute_force_search(points, sample, count + 1), recall
                ),
                count,
            )
            matches = _scan_windows(points, positions, window_size, count + 1)
        else:
            matches = create_local_df(vectors.sparkSession, [], _MATCH_SCHEMA)

        matches_by_probe = (
            _top_k_per_probe(matches, count + 1)
            .groupBy("probe_id")
            .agg(collect_list(struct("vec_id", "score")).alias("found"))
        )
        matches_by_digest = matches_by_probe.join(
            points.select(col("vec_id").alias("probe_id"), "digest"), "probe_id"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return materialize(
            join_lookup(queries, matches_by_digest, ["digest"])
            .select("query_id", inline("found"))
            .filter("vec_id != query_id")
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= count)
        )


def _filter_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    digest = struct(
        xxhash64("embedding").alias("high"), xxhash64(lit(1), "embedding").alias("low")
    )
    return (
        vectors.filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        .select(
            col("vec_id").cast("bigint"),
            "embedding",
            digest.alias("digest"),
            is_query.alias("is_query"),
        )
        .withColumn(
            "version",
            row_number().over(
                Window.partitionBy("vec_id").orderBy("digest", desc("is_query"))
            ),
        )
        .filter("version = 1")
    )


def _select_index_points(
    vectors: DataFrame, queries: DataFrame, count: int
) -> DataFrame:
    """Select the rows to index.

    Among identical vectors, only the first ``count`` can win a tie, and the first serves as the probe for all of them.
    """
    query_digests = queries.select("digest", lit(True).alias("asked")).distinct()
    return (
        vectors.withColumn(
            "copy", row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
        )
        .filter(col("copy") <= count)
        .join(query_digests, "digest", "left")
        .select(
            "vec_id",
            "embedding",
            "digest",
            (col("asked").isNotNull() & (col("copy") == 1)).alias("is_probe"),
        )
    )


def _compute_curve_positions(
    workspace: Workspace, points: DataFrame, curves: Sequence[Curve]
) -> DataFrame:
    """Return each point's position on every curve as ``places``. Numbering continues from one curve to the next."""

    @arrow_udf("array<bigint>")
    def compute_keys(embeddings: pa.Array) -> pa.Array:
        matrix = _to_matrix(embeddings, len(curves[0].centre))
        # A vector that is all zeros after truncation to the sample's dimensions still needs a direction.
        matrix[~matrix.any(axis=1), 0] = 1.0
        return build_list_array(
            np.column_stack([curve.keys(matrix) for curve in curves]).ravel(),
            np.full(len(matrix), len(curves)),
        )

    curve_keys = workspace.materialize(
        points.select(
            "vec_id", posexplode(compute_keys("embedding")).alias("curve", "key")
        )
    )
    positions = with_row_number(curve_keys, ["curve", "key", "vec_id"], "place")
    return workspace.materialize(
        positions.groupBy("vec_id").agg(
            sort_array(collect_list("place")).alias("places")
        )
    )


def _brute_force_search(points: DataFrame, sample: pa.Table, count: int) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_top_matches(sample, batch, count)

    return _top_k_per_probe(
        points.select("vec_id", "embedding").mapInArrow(score_partition, _MATCH_SCHEMA),
        count,
    )


def _estimate_window_size(
    positions: DataFrame, ground_truth: DataFrame, recall: float
) -> int:
    """Return the distance from a query that covers a ``recall`` fraction of true neighbours on at least one curve."""
    min_distance = array_min(
        zip_with("places", "probe_places", lambda left, right: F.abs(left - right))
    )
    pairs = (
        ground_truth.filter("probe_id != vec_id")
        .join(positions, "vec_id")
        .join(positions.toDF("probe_id", "probe_places"), "probe_id")
    )
    return int(pairs.agg(ceil(percentile(min_distance, recall))).first()[0] or 0)


def _scan_windows(
    points: DataFrame, positions: DataFrame, window_size: int, count: int
) -> DataFrame:
    """Score each probe against the blocks its windows overlap. Tasks buffer one block at a time and stream probes."""
    block_size = min(window_size, _BLOCK_ROWS)
    indexed_points = points.join(positions, "vec_id").select(
        "vec_id", "embedding", "is_probe", explode("places").alias("place")
    )
    overlapping_blocks = sequence(
        floor((col("place") - window_size) / block_size),
        floor((col("place") + window_size) / block_size),
    )
    candidates = indexed_points.withColumns(
        {"block": floor(col("place") / block_size), "probes": lit(0)}
    )
    probes = indexed_points.filter("is_probe").withColumns(
        {"block": explode(overlapping_blocks), "probes": lit(1)}
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block, block_batches = None, []
        for batch in batches:
            group_keys = 2 * batch["block"].to_numpy() + batch["probes"].to_numpy()
            for start, stop in pairwise(find_run_boundaries(group_keys).tolist()):
                (block, is_probe), rows = (
                    divmod(group_keys[start], 2),
                    batch[start:stop],
                )
                if block != current_block:
                    current_block, block_batches = block, []
                if not is_probe:
                    block_batches.append(rows)
                elif block_batches:
                    yield from _score_top_matches(
                        rows, pa.Table.from_batches(block_batches), count
                    )

    return (
        candidates.unionByName(probes)
        .select("block", "probes", "vec_id", "embedding")
        .repartition("block")
        .sortWithinPartitions("block", "probes")
        .mapInArrow(score_partition, _MATCH_SCHEMA)
    )


def _top_k_per_probe(matches: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` distinct matches per probe. Spark applies the limit per task before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("probe_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.withColumn("place", rank)
        .filter(col("place") <= count)
        .drop("place")
        .distinct()
    )


def _to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to ``width``."""
    values, lengths = flatten_lists(embeddings)
    matrix = np.zeros((len(lengths), max(lengths.max(initial=0), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _score_top_matches(
    probes: _ArrowData, candidates: _ArrowData, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``count`` candidates for each probe by inner product.

    A matrix product builds a shortlist. Its rounding depends on row position, so shortlisted scores are recomputed.
    """
    candidate_ids = candidates["vec_id"].to_numpy()
    count = min(count, len(candidates))
    candidate_matrix = np.ascontiguousarray(_to_matrix(candidates["embedding"]).T)
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        probe_batch = probes[start : start + _PROBE_BATCH_SIZE]
        probe_matrix = _to_matrix(probe_batch["embedding"], len(candidate_matrix))
        approx_scores = probe_matrix @ candidate_matrix
        tolerance = 1e-12 * np.abs(probe_matrix) @ np.abs(candidate_matrix).max(axis=1)
        rows, columns = np.nonzero(
            approx_scores
            >= (np.partition(approx_scores, -count, axis=1)[:, -count] - tolerance)[
                :, None
            ]
        )
        scores = sum(
            left[rows] * right[columns]
            for left, right in zip(probe_matrix.T, candidate_matrix)
        )
        shortlist = {
            "probe_id": probe_batch["vec_id"].to_numpy()[rows],
            "vec_id": candidate_ids[columns],
            "score": scores,
        }
        order = np.lexsort((shortlist["vec_id"], -scores, rows))
        yield pa.record_batch(shortlist).take(
            order[
                concat_ranges(
                    find_run_boundaries(rows)[:-1], np.full(len(probe_batch), count)
                )
            ]
        )
