"""Compare gap and dropout detection with brute force at bitmap word boundaries, chunk boundaries and int32 limits."""

import random
from itertools import groupby, pairwise

import pytest

from riglake.samples.chunks import CHUNK_FRAMES
from riglake.samples.tracking import detect_dropouts, detect_frame_gaps
from riglake.schemas import TRACKER_TABLE, position_columns
from tests.support import make_input_df, collect_tuples

START_FRAMES = {
    "around zero": -150,
    "across chunks": CHUNK_FRAMES - 150,
    "lowest": -(2**31),
    "highest": 2**31 - 300,
}


@pytest.fixture(scope="module")
def recordings():
    """Map each session to its (frame number, whether tracker 1 has a position) rows, including duplicate frames."""
    rng = random.Random(9)
    rows_by_session = {
        f"{name} {density} {tracking_rate}": [
            (start + offset, rng.random() < tracking_rate)
            for offset in [*range(300), *range(0, 300, 7)]
            if rng.random() < density
        ]
        for name, start in START_FRAMES.items()
        for density, tracking_rate in [
            (1, 1),
            (1, 0),
            (1, 0.9),
            (0.9, 0.1),
            (0.5, 0.5),
            (0.03, 0.5),
        ]
    }
    return rows_by_session | {
        "unnumbered": [(None, True)] * 2,
        "widest": [(-(2**31), False), (None, True), (2**31 - 1, False)],
    }


@pytest.fixture(scope="module")
def tracker(spark, recordings):
    rows = [
        {
            "session_id": session_id,
            "frame_number": frame,
            **dict.fromkeys(position_columns(1), 0.5 if has_position else None),
        }
        for session_id, recording in recordings.items()
        for frame, has_position in recording
    ]
    return make_input_df(spark, TRACKER_TABLE, rows)


def get_frame_numbers(recording):
    return sorted({frame for frame, _ in recording} - {None})


def test_frame_gaps_match_brute_force(tracker, recordings):
    expected = []
    for session_id, recording in recordings.items():
        frames, null_frame_count = get_frame_numbers(recording), sum(
            frame is None for frame, _ in recording
        )
        gaps = [
            next_frame - frame - 1
            for frame, next_frame in pairwise(frames)
            if next_frame - frame > 1
        ]
        counts = (
            len(recording),
            null_frame_count,
            len(frames),
            len(recording) - null_frame_count - len(frames),
        )
        expected.append(
            (session_id, *counts, len(gaps), sum(gaps), max(gaps, default=0), None)
        )
    assert collect_tuples(detect_frame_gaps(tracker)) == sorted(expected)


def test_dropouts_match_brute_force(tracker, recordings):
    expected = []
    for session_id, recording in recordings.items():
        frames, tracked_frames = get_frame_numbers(recording), {
            frame for frame, has_position in recording if has_position
        }
        dropouts = [
            list(run)
            for is_tracked, run in groupby(frames, tracked_frames.__contains__)
            if not is_tracked
        ]
        expected += [
            (session_id, 1, run[0], run[-1], len(run), run[-1] < frames[-1])
            for run in dropouts
        ]
    assert collect_tuples(detect_dropouts(tracker).filter("tracker_num = 1")) == sorted(
        expected
    )
