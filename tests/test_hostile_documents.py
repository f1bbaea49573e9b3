"""Fuzz tests comparing catalog and staging tables with a Python reference, using arbitrarily typed JSON fields."""

import json
import math
import random
import re
from datetime import date, datetime, timezone

import pytest

from riglake.catalog.tables import CAMERAS, ScannedCatalog
from riglake.catalog.views import sessions_full
from riglake.feeds.staging import SESSION_STATS
from tests.support import assert_same_rows, make_input_df, collect_tuples, utc

VALUES = [
    *[
        "null",
        "true",
        "false",
        "0",
        "-0",
        "0.0",
        "7",
        "-3.9",
        "30.0",
        "1E3",
        "2.5e-1",
        "1e-50",
        "2147483648",
    ],
    *[
        "12345678901234567890123",
        "0.1234567890123456789012345",
        "NaN",
        "-Infinity",
        "[]",
        "[1]",
        "{}",
        '{"a":{}}',
    ],
    *[
        '""',
        '"a"',
        '"b"',
        '"A "',
        '"7"',
        '"+7"',
        '"3.7"',
        '"1e2"',
        '"5d"',
        '"٣"',
        '"\\u00e9"',
    ],
    *['"NaN"', '"null"', '"{}"', '"{\\"0\\": {}}"'],
    *[
        '" Yes\\t"',
        '"false"',
        '"0"',
        '"2025-02-29"',
        '"2024-02-29"',
        '"2025-03-01 04:05:06.5"',
        '"12:00"',
    ],
    *[
        '"2025-03-01T23:59:59.1234567Z"',
        '"2025-03-01T00:30:00+02:00"',
        '"2025-03-01T24:01:00"',
        '"1500-01-01T00:00"',
    ],
]
NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def random_json_object(rng, fields):
    """Generate JSON whose keys may be missing, duplicated, escaped or uppercased. Nested fields are usually objects."""
    members = []
    for key in rng.choices(list(fields), k=len(fields) + 3):
        key_variant = rng.choice(
            [key, key, key, key.upper(), f"\\u{ord(key[0]):04x}{key[1:]}"]
        )
        is_nested = fields[key] and rng.random() < 0.8
        members.append(
            f'"{key_variant}": {random_json_object(rng, fields[key]) if is_nested else rng.choice(VALUES)}'
        )
    return "{" + ", ".join(members) + "}"


def inner(value):
    return value if isinstance(value, dict) else {}


def get_session_id(document):
    return (
        document.get("session_id")
        if isinstance(document.get("session_id"), str)
        else None
    )


def label(value):
    return str(value) if type(value) in (str, int) else None


def number(value):
    return (
        float(value)
        if type(value) in (int, float)
        or (type(value) is str and NUMBER_PATTERN.fullmatch(value))
        else None
    )


def measure(value):
    parsed = float(value) if isinstance(value, bool) else number(value)
    return parsed if parsed is not None and math.isfinite(parsed) else None


def as_int(value):
    return int(value) if value is not None and abs(value) < 2**31 else None


def as_exact_int(value):
    return as_int(number(value)) if as_int(number(value)) == number(value) else None


def hour(value):
    return (
        None
        if isinstance(value, str) and not re.fullmatch(r"[+-]?\d+", value)
        else as_int(measure(value))
    )


def flag(value):
    if isinstance(value, str):
        return {"yes": True, "false": False, "0": False}.get(value.strip().lower())
    return value if isinstance(value, bool) else None


def day(value):
    try:
        return date.fromisoformat(value[:10]) if isinstance(value, str) else None
    except ValueError:
        return None


def instant(value):
    try:
        timestamp = datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def files():
    """Return scanned file rows ordered from lowest to highest deduplication precedence."""
    rng = random.Random(1)
    fields = dict.fromkeys(
        ["session_id", "scenario", "start_time", "duration_seconds", "failed"]
    ) | {
        "video_config": dict.fromkeys(["width", "fps"]),
        "cameras": dict.fromkeys(["0", "1", "a.b"], dict.fromkeys(["name", "serial"])),
    }
    return [
        (
            f"/gold/s{i % 900}/metadata.json",
            "gold",
            utc(2025, 1 + i // 900, 1),
            i,
            random_json_object(rng, fields),
        )
        for i in range(2000)
    ]


def test_catalog_matches_python_reference(spark, files):
    expected_sessions, expected_cameras = {}, {}
    for path, *_, text in files:
        document = json.loads(text)
        session_id, video_config = get_session_id(document) or path.split("/")[
            -2
        ], inner(document.get("video_config"))
        expected_sessions[session_id] = (
            label(document.get("scenario")),
            instant(document.get("start_time")),
            number(document.get("duration_seconds")),
            bool(document.get("failed")),
            as_exact_int(video_config.get("width")),
            number(video_config.get("fps")),
        )
        for key, entry in inner(document.get("cameras")).items():
            if isinstance(entry, dict):
                expected_cameras[session_id, key] = label(entry.get("name")), label(
                    entry.get("serial")
                )

    catalog = ScannedCatalog(make_input_df(spark, "layer_files", files))
    typed_columns = [
        "scenario",
        "start_time",
        "duration_seconds",
        "failed",
        "video_width",
        "video_fps",
    ]
    assert_same_rows(
        collect_tuples(
            sessions_full(catalog), "session_id", *typed_columns, "cameras_count"
        ),
        [
            (
                session_id,
                *values,
                sum(
                    camera_session_id == session_id
                    for camera_session_id, _ in expected_cameras
                ),
            )
            for session_id, values in expected_sessions.items()
        ],
    )
    actual_cameras = collect_tuples(
        catalog.read(CAMERAS), "session_id", "camera_key", "name", "serial"
    )
    assert_same_rows(
        actual_cameras, [(*key, *values) for key, values in expected_cameras.items()]
    )


def test_staging_matches_python_reference(spark):
    rng = random.Random(2)
    converters = {
        "operator": label,
        "size_gb": measure,
        "failed": flag,
        "date": day,
        "hour": hour,
        "ingested_at": instant,
    }
    fields = dict.fromkeys(["session_id", *converters])
    docs = [
        (f"d{i % 900:03}", utc(2025, 1 + i // 900, 1), random_json_object(rng, fields))
        for i in range(2000)
    ]
    latest_docs = {
        get_session_id(document := json.loads(text)) or doc_id: document
        for doc_id, _, text in docs
    }

    staged_df = SESSION_STATS.stage(
        make_input_df(spark, SESSION_STATS.input_table, docs)
    )
    assert_same_rows(
        collect_tuples(
            staged_df,
            "session_id",
            "operator_code",
            "size_gb",
            "failed",
            "session_date",
            "hour",
            "ingested_at",
        ),
        [
            (
                session_id,
                *(convert(document.get(key)) for key, convert in converters.items()),
            )
            for session_id, document in latest_docs.items()
        ],
    )
