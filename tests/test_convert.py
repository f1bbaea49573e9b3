"""Tests for converting JSON values of every type to typed columns."""

from datetime import date
from decimal import Decimal

import pytest

from riglake.feeds.sessions import get_shift
from riglake.functions import convert, json, names
from tests.support import evaluate, utc

CASES = {
    convert.to_string: {'"a "': "a ", '""': "", "5": None, "true": None},
    convert.to_label: {
        '" rig-1"': " rig-1",
        "17": "17",
        "123456789012345678901234": "123456789012345678901234",
        "17.0": None,
        "1e2": None,
        "true": None,
    },
    convert.to_number: {
        "2": 2.0,
        '"2.5"': 2.5,
        "-Infinity": float("-inf"),
        '"Infinity"': None,
        "true": None,
    },
    convert.to_whole_number: {
        "1920.0": 1920,
        '"1080"': 1080,
        "1.5": None,
        "3e9": None,
        "NaN": None,
        '"auto"': None,
    },
    convert.to_measure: {
        '"\\t2.5 "': 2.5,
        '"4.471e+01"': 44.71,
        "1746883371.131": 1746883371.131,
        "true": 1.0,
        "false": 0.0,
        **dict.fromkeys(
            ['"5d"', '"1,5"', '"nan"', '"true"', '"0x10"', '"1e999"', "NaN", '""'], None
        ),
    },
    convert.to_truncated_int: {
        "3.9": 3,
        "-3.9": -3,
        '" 5 "': 5,
        "true": 1,
        '"3.7"': None,
        '"5h"': None,
        "3e9": None,
    },
    convert.to_money: {
        "12.34565": Decimal("12.3457"),
        "-12.34565": Decimal("-12.3457"),
        '" 1.5e1 "': Decimal("15"),
        "99999999.99994": Decimal("99999999.9999"),
        **dict.fromkeys(
            ["99999999.99995", "true", '"à définir"', '"1e99999999999"'], None
        ),
    },
    convert.to_flag: {
        "true": True,
        '" Yes "': True,
        '"1"': True,
        '"n"': False,
        '"t"': None,
        "1": None,
        "0": None,
    },
    convert.to_day: {
        '"2026-02-22T23:00:00-05:00"': date(2026, 2, 22),
        **dict.fromkeys(
            ['"2026"', '"2026-2-2"', '"2026-02-30"', '" 2026-02-22"', "20260222"], None
        ),
    },
    convert.to_instant: {
        '"2026-02-22T17:55:19.25Z"': utc(2026, 2, 22, 17, 55, 19, 250000),
        '"2026-02-22 17:55:19"': utc(2026, 2, 22, 17, 55, 19),
        '"2026-02-22T17:55:19,5+02:00"': utc(2026, 2, 22, 15, 55, 19, 500000),
        '"2026-02-22T17:55-0130"': utc(2026, 2, 22, 19, 25),
        '"2026-02-22T17Z"': utc(2026, 2, 22, 17),
        '"2026-02-22"': utc(2026, 2, 22),
        **dict.fromkeys(
            ['"12:00"', '"2026-02-30T10:00:00"', '"2026-02-22T25:00:00"', "1771782919"],
            None,
        ),
    },
}


def apply_conversion(spark, conversion, values):
    documents = [f'{{"field": {value}}}' if value else "{}" for value in values]
    return evaluate(
        spark,
        lambda text: conversion(
            json.read_document(text, ["field"])["document"]["field"]
        ),
        documents,
    )


@pytest.mark.parametrize(
    "conversion", CASES, ids=lambda conversion: conversion.__name__
)
def test_conversion(spark, conversion):
    expected = CASES[conversion] | dict.fromkeys(
        [None, "null", "[1]", '{"a": 1}'], None
    )
    assert (
        dict(zip(expected, apply_conversion(spark, conversion, expected))) == expected
    )


def test_truthiness(spark):
    falsy = [None, "null", "false", "0", "0.0", "-0e0", '""', "[]", "{ }"]
    truthy = ["true", '"false"', '"0"', '"[]"', "2.5", "NaN", "[0]", '{"a": null}']
    assert apply_conversion(spark, convert.is_truthy, falsy + truthy) == [False] * len(
        falsy
    ) + [True] * len(truthy)


def test_shifts(spark):
    shifts = evaluate(
        spark,
        lambda hour: get_shift(hour.cast("int")),
        ["5", "6", "13", "14", "21", "22", None],
    )
    assert [shift[-1] for shift in shifts] == list("3112233")


def test_capture_date_requires_valid_session_name(spark):
    invalid_names = [
        "session_20250230_060000",
        "session_20250414_060000\n",
        "session_20250414_060000_bis",
        "2025-04-14",
    ]
    capture_dates = evaluate(
        spark,
        names.capture_date,
        ["session_20250414_060000", "session_٢٠٢٥٠٤١٤_060000", *invalid_names],
    )
    assert capture_dates == [date(2025, 4, 14), None, None, None, None, None]
