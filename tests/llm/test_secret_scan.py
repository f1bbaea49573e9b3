"""Tests for secret span detection and guess cost estimation. All credentials are fake."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riglake.llm.guessing import SEGMENT_BITS, GuessEstimator, brute_force_bits
from riglake.llm.queries import secret_spans
from riglake.llm.secret_scan import find_secrets, get_frequent_words
from tests.llm.corpus import make_documents_df, clashing_columns_preserved, random_text
from tests.support import collect_dicts

GUESSER = GuessEstimator(["horse", "battery"])


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("P@ssw0rd1987", ["word", "date"]),
        ("horse31-12-1999battery", ["word", "date", "word"]),
        ("x7x7x7x7", ["repeat"]),
        ("z" * 99, ["repeat"]),
        ("zxcvbnhy6", ["keyboard_walk"]),
        ("mnopqrs", ["sequence"]),
        ("hello9Kq%2v", ["word", "brute_force"]),
        ("", []),
    ],
)
def test_min_cost_segmentation_has_expected_patterns(value, patterns):
    assert [segment.pattern for segment in GUESSER.cheapest(value)] == patterns


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["my", "key", "asd", "19", "87", "a", "Q", "%"]), max_size=4
    ).map("".join)
)
def test_segmentation_cost_matches_exhaustive_search(value):
    matches = list(GUESSER.matches(value))

    def min_cost_from(start: int) -> float:
        spans = [
            (end, (end - start) * brute_force_bits(value))
            for end in range(start + 1, len(value) + 1)
        ]
        spans += [(match.end, match.bits) for match in matches if match.start == start]
        return min(
            (bits + SEGMENT_BITS + min_cost_from(end) for end, bits in spans),
            default=0.0,
        )

    assert sum(segment.bits for segment in GUESSER.cheapest(value)) == pytest.approx(
        min_cost_from(0)
    )


def test_only_hard_to_guess_values_are_flagged_as_unguessable(spark):
    expected_by_text = {
        "😀 pwd: 9Kq%2v!x now": [("unguessable", "9Kq%2v!x")],
        "db://kim:Zr8#w1Lq@host": [("unguessable", "Zr8#w1Lq")],
        "password = changeme": [],
        "API_KEY='your_api_key'": [("assign", "API_KEY='your_api_key")],
        "passphrase: 'Horsebattery2024'": [],
        "The secret of a token is its password": [],
        f"{random_text(1, 300_000)} Bearer {'u8Jq2' * 2}zL0w7Tt": [
            ("unguessable", "u8Jq2u8Jq2zL0w7Tt")
        ],
        "": [],
        None: [],
    }
    rows = collect_dicts(
        find_secrets(
            make_documents_df(
                spark, [(None, text) for text in [*expected_by_text, ""]]
            ),
            ["horse", "battery"],
        )
    )
    assert clashing_columns_preserved(rows) and len(rows) == len(expected_by_text) + 1
    for row in rows:
        assert [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["secrets"]
        ] == expected_by_text[row["text"]]


def test_pattern_matches_are_counted_and_sorted_by_start_and_kind(spark, tmp_path):
    text = f"é Token='{'0' * 16}' {'a' * 15} AKIA{'Z' * 14} AKIA{'Z' * 13} secret=short ſecret={'x' * 12}"
    make_documents_df(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    matched_row, null_text_row = collect_dicts(
        secret_spans(spark, str(tmp_path)).orderBy("doc_id").drop("secrets")
    )
    spans = "assign:2:25,hex:9:25,access:43:61"
    assert list(matched_row.values()) == [
        1,
        1,
        1,
        1,
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    ]
    assert list(null_text_row.values()) == [
        2,
        0,
        0,
        0,
        hashlib.sha256().hexdigest(),
        "",
    ]


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    expected_by_text = {
        f'😀 "ApiKey" : "AKIA{"Z" * 14}"': "assign:3:32,access:14:32",
        f"passwd={'x' * 12}\nmy_secret={'x' * 12}": "assign:0:19,assign:23:42",
        f"password = {'x' * 11}": "",
    }
    make_documents_df(spark, list(enumerate(expected_by_text))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_dicts(secret_spans(spark, str(tmp_path)).orderBy("doc_id"))
    assert [(row["spans"], row["base_sha256"]) for row in rows] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected_by_text.values()
    ]


def test_frequent_words_are_counted_across_all_documents(spark):
    docs_df = make_documents_df(
        spark, [(1, "Beta, alpha beta. x9z at"), (2, "BETA gamma alpha"), (3, None)]
    )
    assert get_frequent_words(docs_df, 2) == ["beta", "alpha"]
    assert (
        get_frequent_words(make_documents_df(spark, []))
        == collect_dicts(find_secrets(make_documents_df(spark, [])))
        == []
    )
