"""Tests for the classifier chain on held-out documents. The insults and threats are synthetic."""

import random

import pytest

from riglake.llm.toxicity import train_chain
from riglake.operators.rows import create_local_df
from tests.llm.corpus import make_documents_df, clashing_columns_preserved, random_text
from tests.support import collect_dicts

INSULTS = ("zonk", "Murk", "plonk")
THREATS = ("smite", "thwack")
LABELS = "doc_id bigint, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def make_labeled_example(seed: int) -> tuple[str, int, int, int]:
    rng = random.Random(seed)
    has_insult = rng.random() < 0.15
    has_threat = rng.random() < 0.1
    words = [
        *random_text(seed, rng.randint(5, 80), "abcd").split(),
        *rng.sample(INSULTS, has_insult),
        *rng.sample(THREATS, has_threat),
    ]
    return (
        " ".join(rng.sample(words, len(words))),
        int(has_insult),
        int(has_threat),
        int(has_insult or has_threat),
    )


@pytest.fixture(scope="module")
def chain(spark):
    texts = [
        (doc_id, make_labeled_example(doc_id)[0]) for doc_id in [*range(800), 5, 5]
    ] + [(900, None), (None, "zonk")]
    labels = [
        (doc_id, *make_labeled_example(doc_id)[1:]) for doc_id in [*range(800), 7]
    ] + [(900, None, 0, None), (901, 1, 1, 1)]
    return train_chain(
        make_documents_df(spark, texts),
        create_local_df(spark, labels, LABELS),
        CATEGORIES,
        max_rows=700,
    )


def test_predicts_all_categories_correctly_on_held_out_documents(spark, chain):
    scored_rows = collect_dicts(
        chain.score(
            make_documents_df(
                spark,
                [
                    (doc_id, make_labeled_example(doc_id)[0])
                    for doc_id in range(1000, 1400)
                ],
            )
        )
    )
    assert clashing_columns_preserved(scored_rows)
    for row in scored_rows:
        assert (
            tuple(int(row[f"p_{name}"] >= 0.5) for name in CATEGORIES)
            == make_labeled_example(row["doc_id"])[1:]
        )


def test_later_models_use_earlier_probabilities_as_features(chain):
    assert [len(link.earlier_weights) for link in chain.links] == [0, 1, 2]
    assert (chain.links[-1].earlier_weights > 0).all()


def test_edge_case_rows_are_scored_independently_without_truncation(spark, chain):
    long_text = random_text("long", 300_000, "wxyz")
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "ab"),
            (3, long_text),
            (4, f"{long_text} ZONK!"),
            (5, "cd"),
            (5, "cd"),
        ],
    )
    accepted_df = chain.accepted(docs_df, ["toxic"])
    assert accepted_df.columns == docs_df.columns
    assert sorted(row["doc_id"] or 0 for row in collect_dicts(accepted_df)) == [
        0,
        1,
        2,
        3,
        5,
        5,
    ]


def test_rejects_nothing_when_trained_without_labels(spark, chain):
    untrained_chain = train_chain(
        make_documents_df(spark, []), create_local_df(spark, [], LABELS), CATEGORIES
    )
    assert (
        untrained_chain.accepted(
            make_documents_df(spark, [(1, "zonk")]), CATEGORIES
        ).count()
        == 1
    )
    assert collect_dicts(chain.score(make_documents_df(spark, []))) == []
