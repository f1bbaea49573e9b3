"""Test language identification on synthetic languages with overlapping alphabets and on held-out sample documents."""

import pytest
from pyspark.sql.functions import avg, col

from riglake.llm.language import train_language_model
from riglake.llm.queries import document_languages, read_table
from riglake.operators.rows import create_local_df
from tests.llm.corpus import make_documents_df, clashing_columns_preserved, random_text
from tests.support import collect_dicts, sample_data_dir

ALPHABETS = {"aa": "aabcde", "bb": "defgghi", "cc": "αβγδ"}


def make_multilingual_text(seed: object, **words: int) -> str:
    return ". ".join(
        random_text((seed, lang), count, ALPHABETS[lang])
        for lang, count in words.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, make_multilingual_text(seed, **{lang: 400}))
        for lang in ALPHABETS
        for seed in range(20 if lang == "aa" else 4)
    ]
    return train_language_model(
        create_local_df(
            spark,
            [*rows, (None, "xyz"), ("dd", None), ("ee", "12")],
            "lang string, text string",
        )
    )


def test_identifies_languages_and_proportions_in_mixed_text(spark, model):
    mixtures = [
        {"aa": 200},
        {"bb": 3},
        {"aa": 140, "bb": 60},
        {"cc": 100, "bb": 60, "aa": 40},
        {"bb": 190_000, "cc": 10_000},
    ]
    predictions = collect_dicts(
        model.identify(
            make_documents_df(
                spark,
                [
                    (doc_id, make_multilingual_text("new", **word_counts))
                    for doc_id, word_counts in enumerate(mixtures)
                ],
            )
        )
    )
    assert clashing_columns_preserved(predictions)
    for row in predictions:
        word_counts = mixtures[row["doc_id"]]
        shares = {entry["lang"]: entry["share"] for entry in row["languages"]}
        assert shares == pytest.approx(
            {
                lang: count / sum(word_counts.values())
                for lang, count in word_counts.items()
            },
            abs=0.05,
        )
        assert (row["lang_pred"], row["score"]) == (
            next(iter(word_counts)),
            max(shares.values()),
        )


def test_single_foreign_word_does_not_add_a_language(spark, model):
    (row,) = collect_dicts(
        model.identify(
            make_documents_df(spark, [(1, make_multilingual_text(1, aa=300, cc=1))])
        )
    )
    assert row["languages"] == [{"lang": "aa", "share": 1.0}]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_dicts(
        model.identify(
            make_documents_df(
                spark,
                [(1, None), (2, ""), (2, ""), (None, "12 ½ ?"), (3, "ΑΒΓ"), (4, "語")],
            )
        )
    )
    assert (
        sorted(
            (row["lang_pred"], row["score"])
            for row in predictions
            if row["doc_id"] != 4
        )
        == [("cc", 1.0)] + [("und", 0.0)] * 4
    )
    assert model.languages == ("aa", "bb", "cc")
    assert all(
        row["lang_pred"] in model.languages for row in predictions if row["doc_id"] == 4
    )


def test_handles_empty_inputs(spark, model):
    untrained_model = train_language_model(
        create_local_df(spark, [], "lang string, text string")
    )
    assert (
        untrained_model.identify(make_documents_df(spark, [(1, "abc")]))
        .first()
        .lang_pred
        == "und"
    )
    assert collect_dicts(model.identify(make_documents_df(spark, []))) == []


def test_held_out_accuracy_on_sample_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    held_out_df = (
        document_languages(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "documents"), "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.98
    )
