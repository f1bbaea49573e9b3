"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest

from riglake.llm import jaccard
from riglake.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    clashing_columns_preserved,
    random_text,
)
from tests.support import collect_dicts, collect_tuples


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[start : start + size]
        for start in range(max(len(words) - size + 1, 1))
        if words
    )


def links_by_brute_force(shingle_sets: list[frozenset]) -> list[tuple[int, int]]:
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]


def components_by_brute_force(
    shingle_sets: list[frozenset],
) -> list[tuple[int, int, int]]:
    roots = list(range(len(shingle_sets)))
    for left_id, right_id in links_by_brute_force(shingle_sets):
        if len(pair := {roots[left_id], roots[right_id]}) > 1:
            roots = [min(pair) if root in pair else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in enumerate(roots)
    ]


def make_borderline_texts() -> list[str]:
    """Generate groups of truncated and edited copies, many of them close to the similarity threshold."""
    rng, texts = random.Random(1), []
    for group_id in range(24):
        variants = [random_text(group_id, rng.choice([7, 8, 9, 12, 20, 60, 150]))]
        for variant_id in range(9):
            words = rng.choice(variants).split()
            truncated = " ".join(
                words[: max(len(words) - rng.randint(1, len(words) // 4 + 1), 1)]
            )
            variants.append(
                rng.choice(
                    [
                        truncated,
                        apply_random_edits(
                            " ".join(words),
                            len(words) // 40 + 1,
                            (group_id, variant_id),
                        ),
                    ]
                )
                or "a"
            )
        texts += variants
    rng.shuffle(texts)
    return texts


def test_connected_components_match_brute_force(spark):
    long_text = random_text("long", 60_000)
    texts = [
        *make_borderline_texts(),
        None,
        "",
        " \n",
        "",
        "One two",
        "one\ttwo",
        "one two three",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 900, 1),
    ]
    components_df = find_similarity_components(
        make_documents_df(spark, enumerate(texts))
    )
    assert collect_tuples(components_df) == components_by_brute_force(
        list(map(shingles, texts))
    )


@pytest.mark.parametrize("boundary", [0, 9, 1000])
def test_finds_all_similar_pairs_regardless_of_boundary(spark, boundary):
    rng = random.Random(boundary)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 14))) for _ in range(150)
    ]
    shingle_sets = [shingles(text, 1) for text in texts]
    pairs_df, duplicates_df = find_similar_pairs(
        make_documents_df(spark, enumerate(texts)), words=1, boundary=boundary
    )
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    assert collect_tuples(duplicates_df) == [
        (doc_id, canonical_id)
        for doc_id, canonical_id in enumerate(canonical_ids)
        if canonical_id != doc_id
    ]
    assert collect_tuples(pairs_df, "left_id", "right_id") == [
        pair
        for pair in links_by_brute_force(shingle_sets)
        if set(pair) <= set(canonical_ids)
    ]


def test_large_components_match_brute_force_with_small_tiles_and_low_row_cost(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TILE", 8)
    monkeypatch.setattr(jaccard, "_ROW_COST", 0.25)
    base_text = random_text("base", 120)
    texts = [
        apply_random_edits(text, 1 + seed % 5, seed)
        for seed in range(150)
        for text in (base_text, f"{base_text} {random_text('more', 70)}")
    ]
    texts += [texts[3]] * 100
    components_df = find_similarity_components(
        make_documents_df(spark, enumerate(texts)), boundary=10
    )
    assert collect_tuples(components_df) == components_by_brute_force(
        list(map(shingles, texts))
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    docs = make_documents_df(
        spark,
        [
            (3, text),
            (1, apply_random_edits(text, 1, 1)),
            (None, text),
            (4, other_text),
            (4, other_text),
            (5, None),
            (6, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert clashing_columns_preserved(rows := collect_dicts(deduplicated_df))
    assert sorted(row["doc_id"] or 0 for row in rows) == [0, 1, 4, 5, 6]


def test_handles_empty_input(spark):
    assert collect_dicts(find_similarity_components(make_documents_df(spark, []))) == []
