"""Tests comparing the JSON column expressions with Python's parser. All malformed inputs are synthetic."""

import json as pyjson
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, parse_json, struct

from riglake.functions import json
from riglake.operators.documents import with_document
from riglake.operators.rows import create_local_df
from tests.support import evaluate, collect_tuples

WORDS = st.sampled_from(
    [
        "NaN",
        "Infinity",
        "-Infinity",
        '"',
        "\\",
        "INF",
        ":",
        "é",
        "👍",
        "a/b",
        "~",
        " ",
        "\n",
        "$1",
    ]
)
TEXTS = st.lists(WORDS, max_size=3).map("".join)
SCALARS = (
    st.none() | st.booleans() | st.integers(-(10**20), 10**20) | st.floats() | TEXTS
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
)
DOCUMENTS = st.builds(
    pyjson.dumps,
    st.dictionaries(TEXTS, VALUES, max_size=4),
    ensure_ascii=st.booleans(),
    indent=st.sampled_from([None, 1]),
)
BATCHES = st.lists(DOCUMENTS, min_size=15, max_size=15)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
PARSED_KEYS = pytest.mark.parametrize(
    "keys", [None, ("a", "NaN"), ()], ids=["whole", "some keys", "no key"]
)


def collect_parse_statuses(spark, texts, keys):
    df = create_local_df(spark, enumerate(texts), "place int, text string").repartition(
        2
    )
    return [
        status
        for _, status in collect_tuples(
            with_document(df, "text", keys), "place", "status"
        )
    ]


def reference_parse_status(text):
    try:
        return "ok" if isinstance(pyjson.loads(text), dict) else "not_object"
    except ValueError:
        return "invalid_json"


@PARSED_KEYS
def test_parse_status_matches_python_on_edge_cases(spark, keys):
    texts = [
        *[
            "",
            " ",
            "{",
            "{}",
            " \n{}\r\n",
            "null",
            "[1]",
            '"text"',
            "12",
            "NaN",
            "\ufeff{}",
        ],
        *[
            '{"a":1} x',
            '{"a":1}{"a":2}',
            '{"a":1},',
            '{"a":1},2',
            "{},5]",
            '{"a":1}]',
            '{"a":1,}',
        ],
        *[
            "{'a':1}",
            "{a:1}",
            '{"a":01}',
            '{"a":+1}',
            '{"a":.5}',
            '{"a":"\t"}',
            '{"a":1} // note',
        ],
        *[
            '{"a":nan}',
            '{"a":-NaN}',
            '{"a":+INF}',
            '{"a":-INF}',
            '{"a":+Infinity}',
            '{"a":Infinit}',
        ],
        *[
            '{"a":-Infinity,"b":"+INF","c":1e+5}',
            '{"a":1,"a":2}',
            '{"a":"\\u12"}',
            '{"a":"\\x"}',
        ],
        *[
            '{"broken":[1]}',
            "{},{}",
            '{},{}],"a":[1',
            "{},{}]}",
            '1,"a":2',
            "[{}]",
            "[]",
            '""',
            "true",
        ],
        *[
            '{"a":tru,"b":1}',
            '{"b":tru,"a":1}',
            '{"a":{"x":},"b":1}',
            '{"a":[1,,2]}',
            '{"a":{"x":1]}',
            '{"a":}',
        ],
    ]
    assert collect_parse_statuses(spark, texts, keys) == [
        reference_parse_status(text) for text in texts
    ]
    assert collect_parse_statuses(spark, [None], keys) == ["unreadable"]


@PARSED_KEYS
@HYPOTHESIS_SETTINGS
@given(BATCHES)
def test_truncated_documents_are_invalid(spark, keys, documents):
    texts = [text[:end] for text in documents for end in range(len(text), 0, -7)]
    assert collect_parse_statuses(spark, texts, keys) == [
        reference_parse_status(text) for text in texts
    ]


@PARSED_KEYS
def test_parse_status_matches_python_on_fuzzed_documents(spark, keys):
    rng = random.Random(4)
    document = '{"b": [1.5, {"c": "x\\n"}], "a": {"d": [true, null], "e": "y"}, "NaN": -Infinity, "a": "z", "f": 20}'

    def fuzz_document():
        chars = list(document)
        for i in rng.sample(range(len(chars)), rng.choice([1, 1, 2, 3])):
            chars[i] = rng.choice(["", chars[i]]) + rng.choice(
                ["", *'{}[]",:\\ 0e-x\t']
            )
        return "".join(chars)

    texts = [fuzz_document() for _ in range(20_000)]
    statuses = collect_parse_statuses(spark, texts, keys)
    assert [
        text
        for text, status in zip(texts, statuses, strict=True)
        if status != reference_parse_status(text)
    ] == []


@HYPOTHESIS_SETTINGS
@given(BATCHES)
def test_only_non_finite_numbers_are_replaced_with_null(spark, documents):
    results = evaluate(
        spark,
        lambda text: struct(json.null_non_finite(text), json.count_non_finite(text)),
        documents,
    )
    for text, result in zip(documents, results, strict=True):
        non_finite_tokens = []
        sanitized_json, count = result.values()
        assert pyjson.loads(sanitized_json, parse_constant=pytest.fail) == pyjson.loads(
            text, parse_constant=non_finite_tokens.append
        )
        assert count == len(non_finite_tokens)


@HYPOTHESIS_SETTINGS
@given(BATCHES)
def test_filter_keys_preserves_remaining_fields(spark, documents):
    def drop_nan_key(text):
        return json.filter_keys(json.null_non_finite(text), lambda key: key != "NaN")

    for text, filtered_json in zip(
        documents, evaluate(spark, drop_nan_key, documents), strict=True
    ):
        expected = pyjson.loads(text, parse_constant=lambda _: None)
        expected.pop("NaN", None)
        assert repr(pyjson.loads(filtered_json)) == repr(expected)


@PARSED_KEYS
def test_large_documents_are_parsed_without_truncation(spark, keys):
    text = pyjson.dumps(
        {
            "notes": 'x"\\ NaN' * 100_000,
            "items": [math.nan, "a"] * 20_000,
            "end": math.inf,
        }
    )
    assert collect_parse_statuses(spark, [text], keys) == ["ok"]
    assert evaluate(spark, json.count_non_finite, [text]) == [20_001]


def test_duplicate_keys_keep_last_value(spark):
    duplicate_keys_json = '{"a": 1, "b": {"c": 1, "c": 2}, "a": 3}'
    unique_keys_json = '{"b": 30.0, "a": "x:\\u003a"}'
    assert evaluate(
        spark, json.without_repeated_keys, [duplicate_keys_json, unique_keys_json]
    ) == ['{"a":3,"b":{"c":2}}', unique_keys_json]
    escaped_duplicate_json = '{"a": 1, "a": "\\u0022\\u0022"}'
    escaped_unique_json = '{"b": 30.0, "a": "\\u0022\\""}'
    assert evaluate(
        spark, json.without_repeated_keys, [escaped_duplicate_json, escaped_unique_json]
    ) == ['{"a":"\\"\\""}', escaped_unique_json]
    assert evaluate(
        spark,
        lambda text: json.filter_keys(text, lambda key: key == "a"),
        [duplicate_keys_json],
    ) == ['{"a":3}']


def reference_contains(value, pattern):
    if isinstance(pattern, dict):
        return isinstance(value, dict) and all(
            k in value and reference_contains(value[k], p) for k, p in pattern.items()
        )
    if isinstance(pattern, list):
        return isinstance(value, list) and all(
            any(reference_contains(item, subpattern) for item in value)
            for subpattern in pattern
        )
    return isinstance(value, bool) == isinstance(pattern, bool) and value == pattern


def test_contains_matches_python_reference(spark):
    values = [
        *[
            None,
            True,
            False,
            0,
            1,
            30,
            30.0,
            2.5,
            "30",
            "a",
            "A",
            2**60,
            2**60 + 1,
            [],
            {},
        ],
        *[[1, 2], [2], [[1]], [{"a": 1, "b": 2}], [{"a": 1}, {"b": 2}], [None]],
        *[
            {"a": None},
            {"a": 1},
            {"a.b": 1},
            {"a": {"b": 1}},
            {"a": {}},
            {"a": [1], "b": "x"},
            {"a": []},
        ],
    ]

    def match_patterns(text):
        return array(
            *(
                json.contains(parse_json(text), pattern).eqNullSafe(True)
                for pattern in values
            )
        )

    actual = evaluate(spark, match_patterns, [pyjson.dumps(value) for value in values])
    assert actual == [
        [reference_contains(value, pattern) for pattern in values] for value in values
    ]
