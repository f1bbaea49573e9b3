"""Tests for feed loading and incremental refresh of the materialized rollup."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from riglake.catalog.sync import merge_files
from riglake.feeds.sessions import merge_extracts, merge_feeds
from riglake.feeds.staging import OPERATORS, QUARANTINE, SESSION_STATS, STOP_REPORTS
from riglake.feeds.sync import LOADS, load_feeds
from riglake.marts.activity import operator_days
from riglake.marts.refresh import OPERATOR_ACTIVITY, refresh_operator_days
from riglake.sinks.store import Store
from tests.support import make_input_df, collect_tuples, utc

JULY, AUGUST, SEPTEMBER = (utc(2025, month, 1) for month in (7, 8, 9))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def extract(spark, extracted_at, **docs):
    rows = [
        (doc_id, extracted_at, doc if isinstance(doc, str) else json.dumps(doc))
        for doc_id, doc in docs.items()
    ]
    return make_input_df(spark, "operator_docs", rows)


def test_load_upserts_latest_usable_document_and_quarantines_issues(spark, store):
    load_feeds(
        store,
        {
            STOP_REPORTS: extract(
                spark, JULY, z={"session_id": "s", "hour": 7}, y={"hour": 8}
            )
        },
        JULY,
    )
    updates_df = extract(
        spark,
        AUGUST,
        a={"session_id": "s", "hour": 9},
        b={"session_id": "s", "date": "soon"},
        y='{"ho',
    )
    for _ in range(2):
        load_feeds(store, {STOP_REPORTS: updates_df}, AUGUST)

    assert collect_tuples(
        store.read(STOP_REPORTS.table), "session_id", "mongo_id", "hour", "loaded_at"
    ) == [
        ("s", "b", None, AUGUST),
        ("y", "y", 8, JULY),
    ]
    assert collect_tuples(store.read(QUARANTINE), "doc_id", "reason") == [
        ("b", "bad_date"),
        ("y", "invalid_json"),
    ]
    assert collect_tuples(store.read(LOADS).drop("table_name")) == [
        (JULY, 2, 0, 2, 0, 2),
        (AUGUST, 3, 1, 0, 1, 2),
    ]


def test_merge_extracts_matches_merged_staging_tables(spark):
    stop_reports_df = extract(
        spark,
        JULY,
        z={"session_id": "stopped", "hour": 1},
        y={"session_id": "torn", "hour": 2},
    ).union(
        extract(
            spark,
            SEPTEMBER,
            a={"session_id": "both", "hour": 3, "scenario": "lost with its report"},
            b={"session_id": "stopped", "hour": 4},
            c={
                "session_id": "stopped",
                "hour": 5,
                "month": "May",
                "upload_status": "queued",
                "upload_success": True,
            },
        )
    )
    overlapping_doc = {
        "session_id": "both",
        "date": "2025-06-30",
        "month": "May",
        "upload_status": "x",
        "upload_success": False,
    }
    stats_df = extract(
        spark, JULY, a=overlapping_doc, torn='{"session_id": "torn", "ho'
    )

    merged_df = merge_extracts({STOP_REPORTS: stop_reports_df, SESSION_STATS: stats_df})
    assert collect_tuples(
        merged_df,
        "session_id",
        "source",
        "hour",
        "scenario",
        "month",
        "upload_status",
        "upload_success",
    ) == [
        ("both", "session_stats", None, None, "2025-06", "failed", False),
        ("stopped", "kafka_sessions", 5, None, "May", "queued", None),
        ("torn", "kafka_sessions", 2, None, None, None, None),
    ]
    assert collect_tuples(merged_df) == collect_tuples(
        merge_feeds(STOP_REPORTS.stage(stop_reports_df), SESSION_STATS.stage(stats_df))
    )


def test_passwords_are_never_persisted(spark, store, tmp_path):
    # The password is a dummy test value.
    operators_df = extract(
        spark,
        JULY,
        whole={
            "username": "ana",
            "password": "made-up-secret",
            "cost_profile": {"hourly_cost": 15.0},
        },
        escaped='{"pass\\u0077ord": "made-up-secret", "password": "made-up-secret"}',
        cut='{"username": "bo", "password": "made-up-secret", "ro',
        wrapped=[{"password": "made-up-secret"}],
    )
    assert "secret" not in str(collect_tuples(OPERATORS.clean(operators_df)))
    load_feeds(store, {OPERATORS: operators_df}, JULY)

    assert not any(
        "secret" in str(pq.read_table(file).to_pylist())
        for file in tmp_path.rglob("*.parquet")
    )
    assert collect_tuples(store.read(OPERATORS.table), "operator_id", "raw_doc") == [
        ("escaped", "{}"),
        ("whole", '{"username":"ana","cost_profile":{"hourly_cost":15.0}}'),
    ]
    assert collect_tuples(store.read(QUARANTINE), "doc_id", "reason") == [
        ("cut", "invalid_json"),
        ("wrapped", "not_object"),
    ]


def test_load_is_atomic_and_retryable_when_one_feed_fails(spark, store):
    docs_df = extract(spark, JULY, a={})
    failing_df = docs_df.withColumn(
        "doc", raise_error("the export is gone").cast("string")
    )
    with pytest.raises(PySparkException):
        load_feeds(
            store,
            {STOP_REPORTS: docs_df, SESSION_STATS: failing_df, OPERATORS: docs_df},
            JULY,
        )
    assert store.snapshot().version == 0

    load_feeds(
        store, dict.fromkeys((STOP_REPORTS, SESSION_STATS, OPERATORS), docs_df), JULY
    )
    assert store.snapshot().version == 1
    assert collect_tuples(store.read(LOADS), "total_rows") == [(1,)] * 3


def test_refresh_replaces_only_changed_days(spark, store):
    def make_report(day, operator):
        return {"date": f"2025-06-0{day}", "operator": operator, "duration_s": 3600}

    def make_operator_feed(extracted_at, cost):
        return {
            OPERATORS: extract(
                spark,
                extracted_at,
                ana={"username": "ana", "cost_profile": {"hourly_cost": cost}},
            )
        }

    def refresh():
        refreshed_day_count = refresh_operator_days(store)
        rollup_rows = collect_tuples(
            store.read(OPERATOR_ACTIVITY),
            "session_date",
            "sessions_count",
            "labor_cost_proxy",
        )
        return refreshed_day_count, [
            (day and (day - date(2025, 5, 31)).days, *metrics)
            for day, *metrics in rollup_rows
        ]

    reports_df = extract(
        spark,
        JULY,
        a=make_report(1, "ANA"),
        b=make_report(2, "ana"),
        c=make_report(3, "bo"),
        undated={},
    )
    load_feeds(store, {STOP_REPORTS: reports_df} | make_operator_feed(JULY, 10))
    initial_rows = [(1, 1, 10.0), (2, 1, 10.0), (3, 1, 0.0), (None, 1, None)]
    assert refresh() == (4, initial_rows)
    version = store.snapshot().version
    assert refresh() == (0, initial_rows) and store.snapshot().version == version

    load_feeds(
        store, {SESSION_STATS: extract(spark, AUGUST, undated=make_report(3, "bo"))}
    )
    assert refresh() == (2, [(1, 1, 10.0), (2, 1, 10.0), (3, 2, 0.0)])

    load_feeds(store, make_operator_feed(SEPTEMBER, 12))
    assert refresh() == (2, [(1, 1, 12.0), (2, 1, 12.0), (3, 2, 0.0)])

    layer_files = [
        (f"/{layer}/a/metadata.json", layer, SEPTEMBER, 1.0, "{}")
        for layer in ("bronze", "gold")
    ]
    merge_files(store, make_input_df(spark, "layer_files", layer_files))
    assert refresh() == (1, [(1, 2, 24.0), (2, 1, 12.0), (3, 2, 0.0)])


def test_full_extract_with_one_correction_rebuilds_only_affected_days(
    spark, store, monkeypatch
):
    reports = {f"s{day}": {"date": f"2025-06-0{day}"} for day in range(1, 8)}
    load_feeds(store, {STOP_REPORTS: extract(spark, JULY, **reports)})
    refresh_operator_days(store)
    load_feeds(
        store,
        {
            STOP_REPORTS: extract(
                spark, AUGUST, **reports | {"s1": {"date": "2025-06-02"}}
            )
        },
    )
    assert collect_tuples(
        store.snapshot().changed_keys(STOP_REPORTS.table, since_batch=1)
    ) == [("s1",)]

    rebuilt_sessions = []

    def operator_days_spy(fact_df):
        rebuilt_sessions.extend(collect_tuples(fact_df, "session_id"))
        return operator_days(fact_df)

    monkeypatch.setattr("riglake.marts.refresh.operator_days", operator_days_spy)
    assert refresh_operator_days(store) == 2
    assert rebuilt_sessions == [("s1",), ("s2",)]
    assert collect_tuples(store.read(OPERATOR_ACTIVITY), "sessions_count") == [
        (1,)
    ] * 5 + [(2,)]
