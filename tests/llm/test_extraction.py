"""Test HTML block parsing, the CRF against brute force, and extraction on held-out pages. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riglake.llm.blocks import page_blocks
from riglake.llm.crf import ChainModel, Chains
from riglake.llm.extraction import train_extractor
from riglake.operators.rows import create_local_df
from tests.llm.corpus import random_text
from tests.support import collect_tuples


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a <b>b</b>c\n d<br>e<p>&amp;lt; &copy;&#233;", ["a bc d e", "&lt; ©é"]),
        (
            '<head><title>t</title><script>x="</p>"</script><body>a<style>p{}</style>b<!-- c -->',
            ["ab"],
        ),
        ("<div>a<ul><li>b<li>c</ul>d</div></div>e", ["a", "b", "c", "d", "e"]),
        ('<p hidden>a<div style="display: none"><p>b</div>c', ["c"]),
        (f"<![odd]>a &#{'9' * 5000}; 1 < 2", ["a � 1 < 2"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<p>cut off" + " <a" * 100_000, ["cut off"]),
    ],
    ids=range(7),
)
def test_parses_html_into_text_blocks(html, texts):
    assert [block.text for block in page_blocks(html)[0]] == texts


def test_viterbi_and_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    chains = Chains(
        rng.integers(5, size=16),
        np.full(8, 2),
        rng.integers(2, size=8),
        np.array([4, 0, 1, 3]),
    )
    params = rng.normal(size=13)

    def build_model(weights: np.ndarray) -> ChainModel:
        return ChainModel(weights[:5], weights[5:].reshape(2, 2, 2))

    losses = {
        labels: build_model(params).loss(chains, np.array(labels))[0]
        for labels in product((0, 1), repeat=8)
    }
    best_labels = build_model(params).decode(chains)
    assert sum(np.exp(-loss) for loss in losses.values()) == pytest.approx(1)
    assert tuple(best_labels) == min(losses, key=losses.get)
    numerical_gradient = [
        (
            build_model(params + 1e-6 * unit_vector).loss(chains, best_labels)[0]
            - losses[tuple(best_labels)]
        )
        / 1e-6
        for unit_vector in np.eye(13)
    ]
    assert build_model(params).loss(chains, best_labels)[1] == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def make_page(seed: int, style: str) -> tuple[str, str]:
    """Return a page's HTML and article text. ``style`` selects an ``article``, labelled ``div`` or plain ``div``."""
    rng = random.Random(seed)
    title, *paragraphs = (
        random_text((seed, part), rng.randint(1, 40))
        for part in range(rng.randint(2, 7))
    )
    body = f"<h1>{title}</h1><div class=k1>{random_text(seed, 9)}</div>" + "".join(
        f"<p>{text}" for text in paragraphs
    )
    article = {
        "semantic": f"<article>{body.replace('k1', 'advert')}</article>",
        "labelled": f"<div class=k2 data-main=1>{body.replace('k1', 'k1 data-main=0')}</div>",
        "plain": f"<div class=k2>{body}</div>",
    }[style]
    comments = f"<div id=comments><p>{random_text(-seed, 60)}</div>" * rng.randint(0, 1)
    return (
        f"<ul><li><a href=/>Home</a><li><a href=/>News</a></ul>{article}{comments}<footer>&copy; Someone",
        " ".join([title, *paragraphs]),
    )


def make_pages_df(spark, html_pages):
    return create_local_df(
        spark, enumerate(html_pages), "page_id bigint, html string"
    ).withColumn("text", lit(0))


@pytest.fixture(scope="module")
def extractor(spark):
    labelled_df = make_pages_df(
        spark, [make_page(seed, "labelled")[0] for seed in range(60)]
    )
    return train_extractor(
        labelled_df,
        make_pages_df(
            spark,
            [
                None,
                "no labels",
                *(make_page(seed, "semantic")[0] for seed in range(60)),
            ],
        ),
        max_pages=50,
    )


def test_extracts_articles_from_held_out_pages(spark, extractor):
    html_pages, articles = zip(
        *(
            make_page(seed, style)
            for seed in range(100, 140)
            for style in ("plain", "semantic")
        )
    )
    assert collect_tuples(
        extractor.extract(make_pages_df(spark, html_pages)), "page_id", "text"
    ) == list(enumerate(articles))


def test_handles_edge_case_pages_and_empty_inputs(spark, extractor):
    paragraphs = [random_text(seed, 12) for seed in range(20_000)]
    result_df = extractor.extract(
        make_pages_df(
            spark, [None, "", "", "<script>x", "<article><p>" + "<p>".join(paragraphs)]
        )
    )
    assert [text for _, text in collect_tuples(result_df, "page_id", "text")] == [
        "",
        "",
        "",
        "",
        " ".join(paragraphs),
    ]
    assert collect_tuples(
        train_extractor(make_pages_df(spark, [])).extract(
            make_pages_df(spark, ["<p>text"])
        ),
        "text",
    ) == [("",)]
    assert extractor.extract(make_pages_df(spark, [])).count() == 0
