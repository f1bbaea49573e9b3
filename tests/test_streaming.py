"""Compare each stream with its batch equivalent, given out-of-order rows, a restart and a replayed micro-batch."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from riglake.catalog.documents import parse_files
from riglake.catalog.tables import CATALOG_TABLES, QUARANTINE
from riglake.feeds.staging import STOP_REPORTS
from riglake.lake.by_day import DailyLake
from riglake.plans.inputs import Inputs
from riglake.schemas import SAMPLE_TABLES
from riglake.sinks.store import Store
from riglake.sources.tables import stream_table
from riglake.streaming import catalog, feeds, samples
from riglake.streaming.runner import StreamOptions
from tests.support import (
    assert_same_rows,
    sample_data_dir,
    make_input_df,
    collect_tuples,
    utc,
)

NUM_BATCHES = 3


@pytest.fixture
def inputs(spark):
    return Inputs(spark, sample_data_dir("sf0.001"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def run_with_a_crash(inputs, tmp_path, monkeypatch):
    """Return a runner that fails a stream right after it writes its second micro-batch, then restarts it."""

    def run(start_stream, tables, sink, write_method):
        for table in tables:
            arrow_table = pq.read_table(f"{inputs.sources.folder}/{table}.parquet")
            shuffled_indices = random.Random(table).sample(
                range(len(arrow_table)), len(arrow_table)
            )
            (tmp_path / f"{table}.parquet").mkdir()
            for batch in range(NUM_BATCHES):
                pq.write_table(
                    arrow_table.take(shuffled_indices[batch::NUM_BATCHES]),
                    tmp_path / f"{table}.parquet/{batch}.parquet",
                )

        original_write = getattr(sink, write_method)
        write_calls = []

        def write_then_crash(changes):
            original_write(changes)
            write_calls.append(changes)
            if len(write_calls) == 2:
                raise RuntimeError("a made-up crash")

        def start_query():
            streams = (
                stream_table(inputs.spark, str(tmp_path), table, files_per_batch=1)
                for table in tables
            )
            return start_stream(
                *streams, sink, StreamOptions(str(tmp_path / "checkpoint"))
            )

        monkeypatch.setattr(sink, write_method, write_then_crash)
        with pytest.raises(StreamingQueryException, match="a made-up crash"):
            start_query().awaitTermination()
        start_query().awaitTermination()
        assert len(write_calls) == NUM_BATCHES + 1

    return run


def test_catalog_stream_matches_batch(inputs, store, run_with_a_crash):
    run_with_a_crash(catalog.follow_scans, ["layer_files"], store, "upsert")
    for table in CATALOG_TABLES:
        assert_same_rows(
            collect_tuples(store.read(table)),
            collect_tuples(inputs.catalog.read(table)),
        )
    scan_history = collect_tuples(
        parse_files(inputs.layer_files), "file_path", "scanned_at", "status"
    )
    latest_status = {path: status for path, _, status in scan_history}
    assert collect_tuples(store.read(QUARANTINE), "file_path", "reason") == [
        item for item in latest_status.items() if item[1] != "ok"
    ]


def test_uploads_stream_matches_batch(inputs, tmp_path, run_with_a_crash):
    lake = DailyLake(inputs.spark, str(tmp_path / "lake"))
    run_with_a_crash(
        samples.follow_uploads, ["raw_session_files"], lake, "put_sessions"
    )
    for table in SAMPLE_TABLES:
        assert_same_rows(
            collect_tuples(lake.read(table)),
            collect_tuples(inputs.uploads.samples(table)),
        )


def test_session_feeds_stream_matches_batch(inputs, store, run_with_a_crash):
    run_with_a_crash(
        feeds.follow_session_feeds,
        ["kafka_session_docs", "session_stat_docs"],
        store,
        "upsert",
    )
    assert_same_rows(
        collect_tuples(store.read(feeds.FEED_SESSIONS)),
        collect_tuples(inputs.feed_sessions),
    )


def test_rig_activity_stream_matches_batch(inputs, store, run_with_a_crash):
    run_with_a_crash(feeds.follow_rig_activity, ["kafka_session_docs"], store, "upsert")
    grouped_reports = inputs.staged(STOP_REPORTS).groupBy("session_date", "station_id")
    expected_df = grouped_reports.agg(
        count("*"), F.sum(zeroifnull("duration_s")) / 3600
    )
    actual_df = store.read(feeds.LIVE_RIG_ACTIVITY)
    assert_same_rows(
        collect_tuples(
            actual_df, "session_date", "station_id", "sessions_count", "raw_hours"
        ),
        collect_tuples(expected_df),
    )


def test_recordings_stream_matches_batch(inputs, store, run_with_a_crash):
    run_with_a_crash(samples.follow_recordings, ["tracker_positions"], store, "upsert")
    assert_same_rows(
        collect_tuples(store.read(samples.SESSION_PROGRESS)),
        collect_tuples(samples.aggregate_session_progress(inputs.tracker)),
    )


def test_correction_reassigns_session_and_late_stale_report_is_ignored(spark, store):
    def apply_reports(month, **rig_by_session):
        docs = [
            (session_id, utc(2025, month, 1), f'{{"station_id": "{rig}"}}')
            for session_id, rig in rig_by_session.items()
        ]
        feeds.update_live_rig_activity(
            store, make_input_df(spark, "kafka_session_docs", docs)
        )
        return dict(
            collect_tuples(
                store.read(feeds.LIVE_RIG_ACTIVITY), "station_id", "sessions_count"
            )
        )

    assert apply_reports(7, a="east", b="west", c="west") == {"east": 1, "west": 2}
    assert apply_reports(9, a="north", b="north") == {"north": 2, "west": 1}
    assert apply_reports(8, a="south") == {"north": 2, "west": 1}
