"""Test Hilbert curve keys, and check nearest neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from riglake.llm.hilbert import hilbert_keys
from riglake.llm.neighbours import find_nearest_neighbours
from riglake.operators.rows import create_local_df
from tests.support import collect_tuples


def search(spark, rows, **options) -> list[tuple]:
    vectors = create_local_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    ).withColumn("digest", lit("clash"))
    return collect_tuples(
        find_nearest_neighbours(vectors, col("vec_id") % 20 == 0, **options)
    )


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("spread", [0.2, 100.0])
def test_recall_on_clustered_and_unclustered_vectors(spark, spread):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(60, 32))[rng.integers(60, size=6000)]
        + spread * rng.normal(size=(6000, 32))
    ).astype(np.float32)
    neighbours = search(spark, enumerate(vectors.tolist()), sample_rows=100)
    exact_scores = vectors[::20].astype(float) @ vectors.T.astype(float)
    exact_scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    expected_pairs = {
        (20 * row, column)
        for row, top_ids in enumerate(np.argsort(-exact_scores)[:, :20].tolist())
        for column in top_ids
    }
    assert [row[:2] for row in neighbours] == list(
        product(range(0, 6000, 20), range(1, 21))
    )
    assert len(
        expected_pairs
        & {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in neighbours}
    ) >= 0.9 * len(expected_pairs)
    assert [score for *_, score in neighbours] == pytest.approx(
        [
            exact_scores[query_id // 20, neighbour_id]
            for query_id, _, neighbour_id, _ in neighbours
        ],
        rel=1e-12,
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    neighbours = search(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)], count=3
    )
    assert [row[2] for row in neighbours] == [1, 2, 3] + [0, 1, 2] * 14


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, [-1.0, 0.0]),
        (3, [0.0, 0.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(20 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)]
    assert search(spark, rows) == [(0, 1, 1, 3.0), (0, 2, 3, 0.0), (0, 3, 2, -1.0)]


def test_handles_empty_input(spark):
    assert search(spark, []) == []
